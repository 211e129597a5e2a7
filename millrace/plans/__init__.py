"""Build validated DataFrame plans from job configurations."""
