"""Data quality checks for issues that the cleaning rule does not catch."""
