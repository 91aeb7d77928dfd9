"""Models fitted to the accounts: learned bins, clusters and lookups, forecasts and outlier scores."""
