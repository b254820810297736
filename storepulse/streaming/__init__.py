"""Structured Streaming jobs: continuous ingest, tables and alerts with checkpointed state."""
