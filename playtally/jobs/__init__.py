"""Batch jobs that write data.

Rerun a job to recover from an interruption. Import and repair populate a new store and fail if it is not empty.
"""
