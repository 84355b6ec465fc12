"""Trip-level extracts: filtered by zone, ranked by measure or ordered by time."""
