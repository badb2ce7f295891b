"""Batch jobs that modify a store. Each is idempotent and safe to rerun after an interruption."""
