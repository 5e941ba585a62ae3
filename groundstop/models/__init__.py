"""Statistical models of weather-related flight cancellations and delays."""
