"""Reports on flight cancellations, delays and the associated weather."""
