"""Structured Streaming versions of the ledger ingest and alerting rules."""
