"""Batch jobs, one package per topic.

Each package implements its logic as DataFrame transformations. ``queries`` applies them to the
tables in a data directory, and ``sql`` provides independent DuckDB queries for the same results.
"""
