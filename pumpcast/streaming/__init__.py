"""Structured Streaming jobs.

Each job stores its checkpoint alongside its tables in a single output directory and resumes from it without losing or
duplicating input. Uploads can arrive weeks late and pump clocks can be off by years, so no job uses a watermark.
"""
