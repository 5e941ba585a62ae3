"""A Spark warehouse of flight cancellations, delays and related weather data."""
