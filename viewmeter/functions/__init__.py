"""Column expressions and constants shared by all jobs."""
