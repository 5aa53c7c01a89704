"""The settlement estimator: a linear model of the amount paid for a vehicle claim."""
