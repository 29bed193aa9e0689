"""Structured Streaming audits.

Each module has a job class, which accepts any streaming DataFrame and can run continuously, and a
``(spark, data_dir)`` function that runs the job on a stored table and returns the final result.

No job sets a watermark: business records can arrive months late, and an audit must not drop any.
"""
