"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and one job of
``(spark, base_dir)`` that applies it to a whole table.
"""
