"""Structured Streaming versions of the notice, cleanse, ingest and
landed-file validation jobs, restartable from their checkpoints."""
