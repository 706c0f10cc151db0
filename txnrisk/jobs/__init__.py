"""Batch jobs that read their input, run the operators and publish the results."""
