"""Operators that prepare a text corpus for language model training.

Each module holds one operator over DataFrames and, where it makes sense, a thin
``*_job(spark, root)`` that applies it to the stored tables under ``root``.
"""
