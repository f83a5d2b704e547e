"""Idempotent batch jobs that chain operators between the inputs and a store."""
