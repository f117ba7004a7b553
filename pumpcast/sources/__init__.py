"""Readers and writers: input tables, export files, context matrices, datasets, models and forecasts."""
