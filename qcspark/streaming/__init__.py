"""Structured Streaming views of delivered results."""
