"""Structured Streaming jobs with checkpointed state and exactly-once file sinks."""
