"""Traffic analyses: demand, zone flows, trip timing and revenue."""
