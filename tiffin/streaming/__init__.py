"""Structured Streaming versions of the jobs that process requests as they arrive."""
