"""Readers for archives, feeds, topics and keyed tables."""
