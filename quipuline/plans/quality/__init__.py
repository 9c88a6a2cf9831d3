"""Integrity checks and profiles of the declared tables."""
