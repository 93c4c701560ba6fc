"""Structured Streaming jobs.

Each module has a ``start`` function that takes input streams and an output directory and returns the running query,
and a ``(spark, data_dir)`` entry point that processes all available input and returns the stored result. No job uses
a watermark, because clinical records can arrive years late and must still be included.
"""
