"""Batch jobs that read inputs, write outputs and report their results."""
