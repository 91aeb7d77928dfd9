"""Table readers, writers and validation."""
