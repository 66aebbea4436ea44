"""The warehouse models: silver views, the gold star schema and the marts."""
