"""DataFrame transformations. Thresholds and the current time are passed in as arguments."""
