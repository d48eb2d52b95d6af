"""Parse raw lines and records into typed events, and report on data dropped during ingestion."""
