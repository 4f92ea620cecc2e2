"""Batch jobs that fully rebuild the lakehouse layers and validate the tables they publish."""
