"""Batch jobs that read their inputs, apply the operators and write to the given output locations."""
