"""Structured Streaming versions of the per-loan rollups."""
