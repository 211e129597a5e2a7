"""Reports over the stored topics and file-based tables."""
