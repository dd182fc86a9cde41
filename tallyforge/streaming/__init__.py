"""Structured Streaming versions of the batch jobs.

Each job takes streaming DataFrames and an output folder and returns a ``DataStreamWriter`` with its
sink and checkpoint set. Start it with any trigger, or call ``sinks.catch_up`` from a scheduler.
Each job has a companion query that backfills it from archived tables and returns the final table.
"""
