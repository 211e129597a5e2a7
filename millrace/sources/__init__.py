"""Sources for reading messages and static tables."""
