"""Whole jobs.  Each takes ``(spark, base_dir, **params)`` and returns a DataFrame.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write files take an output folder, by default a fresh folder
under the session's checkpoint directory.
"""
