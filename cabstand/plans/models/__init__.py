"""Models fitted to trip data. Predictive models train on earlier months and score the last one."""
