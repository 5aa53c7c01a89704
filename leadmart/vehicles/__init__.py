"""Map free-text vehicle entries to a standard make and model, and maintain the lookup table."""
