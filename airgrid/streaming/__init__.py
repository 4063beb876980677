"""Structured Streaming versions of the jobs, with checkpointed state."""
