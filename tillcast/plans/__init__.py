"""Batch jobs: each reads its inputs, applies operators and models, and stores the results."""
