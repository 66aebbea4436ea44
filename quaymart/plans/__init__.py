"""Multi-step jobs on a persisted warehouse: build, publish, export and refresh."""
