"""Structured Streaming jobs: the continuous monitor and its variants."""
