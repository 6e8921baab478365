"""Readers and writers: input tables, the chart store, exports and scratch space."""
