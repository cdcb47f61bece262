"""Structured Streaming jobs whose final results do not depend on arrival order."""
