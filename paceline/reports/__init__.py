"""Distance, goal and trend reports over the activities table."""
