"""Column expressions shared by the jobs.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation; none is a Python UDF.
"""

from adtally.functions.exprs import (
    PF5,
    M4,
    KW6,
    O5,
    lower_trim,
    money,
    month_key,
    month_start,
    nullif_blank,
    pct,
    ratio,
    round_half_up,
    slug,
    sum_money,
    url_param,
    as_int_flag,
    family_flags,
    campaign_id_from_path,
    to_number,
)

__all__ = [
    "PF5", "M4", "KW6", "O5", "lower_trim", "money", "month_key", "month_start",
    "nullif_blank", "pct", "ratio", "round_half_up", "slug", "sum_money", "url_param",
    "as_int_flag", "family_flags", "campaign_id_from_path", "to_number",
]
