"""Readers and writers for input tables, CSV folders, models, mappings and result tables."""
