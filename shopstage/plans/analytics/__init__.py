"""Reports computed from the current versions of raw feed records."""
