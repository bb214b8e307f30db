"""Scans of landed and delimited sources, and sinks to files, databases and REST endpoints."""
