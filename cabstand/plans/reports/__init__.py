"""The standard reports on tips, tolls, cross-zone travel and peak hours."""
