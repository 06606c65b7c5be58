"""Continuous mediation on Structured Streaming."""
