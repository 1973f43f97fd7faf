"""Structured Streaming jobs: sources, per-batch sinks and stateful operators."""
