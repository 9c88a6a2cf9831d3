"""Readers for the declared tables, and writers for results, partitioned tables and scratch data."""
