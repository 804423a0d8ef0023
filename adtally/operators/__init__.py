"""Operators: pure DataFrame-to-DataFrame jobs, plus ``*_job(spark, root)`` runners
that apply them to the stored tables under ``root``."""
