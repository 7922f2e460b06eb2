"""Structured Streaming versions of ingest, enrichment, dedupe and gold refresh."""
