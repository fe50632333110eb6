"""Structured Streaming ingest: batch files to day partitions, running totals, silver."""
