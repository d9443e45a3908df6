"""Batch jobs that run operators against a store and control the write order."""
