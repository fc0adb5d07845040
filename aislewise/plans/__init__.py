"""Batch jobs that write to the warehouse, from individual steps to end-to-end loads."""
