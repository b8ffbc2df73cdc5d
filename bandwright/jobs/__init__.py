"""Batch jobs that save models, write predictions or maintain tables."""
