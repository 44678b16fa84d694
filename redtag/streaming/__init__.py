"""Streaming jobs that keep stored tables up to date between the weekly runs.

Late-arriving rows must never be dropped, so a watermark can't be used to bound Spark's streaming
state. The jobs keep their state in tables instead, which batch jobs and users can also query.
"""
