"""Batch jobs that compose operators over the source tables to build reports and output tables."""
