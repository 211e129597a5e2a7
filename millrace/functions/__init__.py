"""User-defined functions for job SQL, and their config-driven registration."""
