"""Profiling of the raw inputs: contents, missing values and rows that cleaning will drop."""
