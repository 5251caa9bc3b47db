"""Structured Streaming jobs and their run helpers."""
