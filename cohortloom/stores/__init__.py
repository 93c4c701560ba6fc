"""Incrementally maintained tables. Every update is safe to interrupt and retry."""
