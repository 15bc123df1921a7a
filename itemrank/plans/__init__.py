"""Batch jobs that read inputs from the given locations and publish tables to a warehouse."""
