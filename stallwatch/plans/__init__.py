"""Batch jobs: each reads stored inputs, applies operators and publishes its outputs."""
