"""Expression helpers: rounding, guarded ratios, money, keys and text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column groups used throughout the jobs.
M4 = ["impressions", "clicks", "cost", "conversions"]
KW6 = ["campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "keyword", "match_type"]
O5 = ["apps", "approved", "funded", "production", "value"]
PF5 = ["cc_appvd", "deposit_appvd", "personal_appvd", "vehicle_appvd", "heloc_appvd"]

# Product families whose approvals are counted in the five PF5 columns, in column order.
PRODUCT_FAMILIES = {
    "cc_appvd": "Credit Card",
    "deposit_appvd": "Xpress App",
    "personal_appvd": "Personal Loan",
    "vehicle_appvd": "Vehicle Loan",
    "heloc_appvd": "Home Equity Loan",
}

MICROS = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double.

    The value first becomes a decimal with 12 places, which absorbs binary noise
    (a mean of 0.2247 and 0.2248 is 0.22475, not 0.22474999999999998), and is then
    rounded exactly. Sums and means therefore round the same whatever the order in
    which partitions were added.
    """
    return F.round(col(c).cast("decimal(38,12)"), places).cast("double")


def ratio(num: str | Column, den: str | Column, default=None) -> Column:
    """``num / den`` as a double; ``default`` (NULL when None) unless den is positive or negative."""
    num, den = col(num), col(den)
    value = F.when(den != 0, num.cast("double") / den.cast("double"))
    return value if default is None else value.otherwise(F.lit(default))


def pct(num: str | Column, den: str | Column, default=None) -> Column:
    """``100 * num / den`` with the same guard as :func:`ratio`."""
    num, den = col(num), col(den)
    value = F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))
    return value if default is None else value.otherwise(F.lit(default))


def money(micros: str | Column) -> Column:
    """Micros (BIGINT millionths) to currency units as an exact decimal."""
    return col(micros).cast("decimal(38,0)") / F.lit(MICROS)


def sum_money(micros: str | Column) -> Column:
    """Sum micros exactly (integer addition is order independent) and convert to a double."""
    return (F.sum(col(micros)).cast("decimal(38,0)") / F.lit(MICROS)).cast("double")


def month_key(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def month_start(month: str) -> Column:
    return F.to_date(F.lit(month + "-01"))


def lower_trim(c: str | Column) -> Column:
    """Lower-case and strip outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.lower(col(c)), r"(?U)^\s+|\s+$", "")


def nullif_blank(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)


def as_int_flag(c: str | Column) -> Column:
    return F.when(col(c), F.lit(1)).otherwise(F.lit(0))


def family_flags(approved: str | Column, family: str | Column) -> list[Column]:
    """The five product-family approval flags (1 when approved and the family matches)."""
    approved, family = col(approved), col(family)
    return [
        F.when(approved & (family == F.lit(name)), F.lit(1)).otherwise(F.lit(0)).alias(flag)
        for flag, name in PRODUCT_FAMILIES.items()
    ]


def url_param(url: str | Column, name: str) -> Column:
    """A query-string parameter of a URL, percent-decoded; NULL when absent or malformed."""
    raw = F.try_parse_url(col(url), F.lit("QUERY"), F.lit(name))
    return F.try_url_decode(raw)


def campaign_id_from_path(path: str | Column) -> Column:
    """First 11-digit run enclosed by '/', else the first 11 consecutive digits; NULL if none."""
    path = col(path)
    slashed = F.regexp_extract(path, r"/(\d{11})/", 1)
    anywhere = F.regexp_extract(path, r"(\d{11})", 1)
    return F.coalesce(nullif_blank(slashed), nullif_blank(anywhere))


def to_number(c: str | Column, type_: str = "double") -> Column:
    """Parse text as a number: NULL or unparsable text gives 0."""
    return F.coalesce(F.trim(col(c)).try_cast(type_), F.lit(0).cast(type_))


def slug(name: str | Column, max_len: int = 30) -> Column:
    """Client slug: lower-case; spaces and hyphens to '_'; keep Unicode letters,
    digits and '_'; collapse runs of '_'; strip outer '_'; cut to ``max_len``."""
    s = F.lower(col(name))
    s = F.regexp_replace(s, r"[ \-]", "_")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.substring(s, 1, max_len)
