"""Derived delivery metrics shared by reports and detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtally.functions.exprs import pct, ratio


def with_rates(df: DataFrame) -> DataFrame:
    """Add ``ctr`` and ``conv_rate`` (both x100) and ``cpc``, each 0 on a zero
    denominator, and ``cpa``, NULL when there are no conversions."""
    return df.withColumns({
        "ctr": pct("clicks", "impressions", 0.0),
        "conv_rate": pct("conversions", "clicks", 0.0),
        "cpc": ratio("cost", "clicks", 0.0),
        "cpa": ratio("cost", "conversions"),
    })
