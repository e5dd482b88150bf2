"""Structured Streaming jobs for scoring requests and campaign updates."""
