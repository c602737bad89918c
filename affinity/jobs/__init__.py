"""Batch jobs that read their inputs from a workspace and write tables or models back to it."""
