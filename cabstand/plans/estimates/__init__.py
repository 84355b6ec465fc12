"""Estimates from sketches, sampling and bootstrap resampling, each with a documented error."""
