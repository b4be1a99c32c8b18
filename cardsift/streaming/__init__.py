"""Structured Streaming jobs that score requests and monitor the scoring service."""
