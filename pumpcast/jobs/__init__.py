"""Rerunnable multi-step jobs that take DataFrames and write their results under an output path."""
