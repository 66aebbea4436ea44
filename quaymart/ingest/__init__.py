"""Jobs that load and repair the bronze table."""
