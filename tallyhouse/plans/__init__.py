"""Batch jobs. Each reads its inputs, composes operators and publishes its tables together."""
