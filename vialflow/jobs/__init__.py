"""Batch jobs that publish or maintain stored results. All are safe to interrupt and rerun."""
