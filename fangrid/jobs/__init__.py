"""Batch jobs that execute the plans, write the results to the given paths, and log a summary."""
