"""Batch jobs: each applies operators to its inputs and stores the results in a warehouse."""
