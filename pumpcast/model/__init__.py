"""Forecasting model components and the batched computations that run inside Spark tasks."""
