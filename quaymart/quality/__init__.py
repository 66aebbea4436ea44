"""Load validation rules, model tests, reconciliation and data profiling."""
