"""Dashboard datasets computed from the marts."""
