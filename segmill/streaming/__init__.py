"""Structured Streaming jobs over the live transaction feed and the account change log.

Messages may be redelivered and arrive arbitrarily late, so no job uses a watermark. Each job stores its
tables and checkpoint in one folder and resumes from there. Results don't depend on batch sizes,
arrival order or restarts.
"""
