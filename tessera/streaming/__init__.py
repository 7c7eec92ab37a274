"""Structured Streaming jobs: incremental ingest, de-duplication and state
that survive restarts through checkpoints and idempotent sinks."""
