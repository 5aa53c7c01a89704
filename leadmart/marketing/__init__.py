"""Marketing reports on leads, customers and case value by campaign and channel."""
