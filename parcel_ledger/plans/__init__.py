"""Batch jobs that orchestrate sources and operators: ingest, publish, validate and refresh."""
