"""Checkpointed Structured Streaming jobs that run until caught up (availableNow)."""
