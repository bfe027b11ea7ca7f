"""Outputs that persist results: request-keyed extract snapshots and upserted tables."""
