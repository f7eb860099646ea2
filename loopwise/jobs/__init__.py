"""Batch jobs that operate on a store. Each can be safely interrupted and rerun."""
