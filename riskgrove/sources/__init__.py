"""Readers and writers for CSV folders, dataset versions, models and run records."""
