"""Readers for topic exports, index snapshots and plain tables."""
