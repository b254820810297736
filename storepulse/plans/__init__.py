"""Batch jobs and dashboard reports composed from the operators."""
