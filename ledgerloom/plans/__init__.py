"""Batch jobs that compose operators and publish the resulting tables to a store."""
