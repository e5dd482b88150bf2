"""Readers and writers for input tables, CSV files, saved models and job outputs."""
