"""Structured Streaming jobs: current-state upserts, hourly counts with a watermark, page and staff-file ingestion."""
