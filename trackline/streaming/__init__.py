"""Incremental versions of the jobs on Structured Streaming, merging into keyed tables."""
