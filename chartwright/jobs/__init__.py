"""Batch jobs that update a store or a persisted table and report on quarantined rows."""
