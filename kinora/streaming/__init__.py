"""Structured Streaming jobs over file sources, with checkpointed, idempotent micro-batch sinks."""
