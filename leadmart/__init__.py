"""A CRM lead warehouse and a vehicle settlement estimator, built on PySpark."""

__version__ = "0.1.0"
