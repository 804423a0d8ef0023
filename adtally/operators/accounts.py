"""Account registry work: eligible accounts, client slugs, registry reconciliation,
the client directory, backfill plans and conversion-action audits."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import lower_trim, slug
from adtally.functions.joins import small_side
from adtally.operators.rollups import month_manifest
from adtally.session import new_run_folder
from adtally.sources.ingest import campaign_daily_micros
from adtally.sources.tables import Tables

SLUG_LENGTH = 30
MAX_SUFFIX = 99

# The per-family assignment runs in Python workers; ship this module's functions by
# value so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def active_accounts(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Enabled, non-manager live accounts with the registry's client id, else ``account_{id}``."""
    mapping = (registry.where(F.col("client_id").isNotNull())
               .select("customer_id", F.col("client_id").alias("_mapped")).dropDuplicates(["customer_id"]))
    live = listing.where((F.col("status") == "ENABLED") & ~F.col("manager"))
    return (live.join(mapping, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("_mapped", F.concat(F.lit("account_"), F.col("customer_id"))).alias("client_id"),
                    "name"))


def slug_family(c) -> "F.Column":
    """A key shared by every slug an account could take (its base and each suffixed
    variant): the text with trailing ``_`` and ``_<digits>`` groups stripped, cut to
    ``SLUG_LENGTH - 3`` characters, and stripped again. Accounts whose candidate slugs
    can collide always share it, so assignment runs per family."""
    strip = r"(_+\d*)+$"
    once = F.regexp_replace(c, strip, "")
    return F.regexp_replace(F.substring(once, 1, SLUG_LENGTH - 3), strip, "")


def _assign_family(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential slug assignment inside one family, in customer id order."""
    taken = set(pdf.loc[pdf["kind"] == "taken", "slug"].dropna())
    new = pdf[pdf["kind"] == "new"].sort_values("customer_id")
    out = []
    for row in new.itertuples(index=False):
        base = row.base
        chosen = None
        if base not in taken:
            chosen = base
        else:
            for n in range(2, MAX_SUFFIX + 1):
                suffix = f"_{n}"
                cand = base[:SLUG_LENGTH - len(suffix)] + suffix
                if cand not in taken:
                    chosen = cand
                    break
        if chosen is not None:
            taken.add(chosen)
        out.append((row.customer_id, row.name, chosen))
    return pd.DataFrame(out, columns=["customer_id", "name", "slug"])


def assign_slugs(new_accounts: DataFrame, registry: DataFrame, prefix: str = "tenant-") -> DataFrame:
    """Give each new account a unique client slug and a SHA-256 tenant key.

    Base slug: see :func:`adtally.functions.slug`. A taken base gets the first free
    ``_2`` .. ``_99`` suffix, the base shortened so the slug stays within 30
    characters. Accounts are served in customer id order and each assigned slug
    becomes taken. Only accounts of the same :func:`slug_family` can collide, so the
    sequential rule runs per family in parallel; a family is bounded by the 99
    suffixes it can hand out.
    """
    new = new_accounts.select("customer_id", "name", slug("name", SLUG_LENGTH).alias("base"))
    new_rows = new.select(slug_family(F.col("base")).alias("family"), F.lit("new").alias("kind"),
                          "customer_id", "name", "base", F.lit(None).cast("string").alias("slug"))
    taken = (registry.where(F.col("client_id").isNotNull())
             .select(slug_family(F.col("client_id")).alias("family"), F.lit("taken").alias("kind"),
                     F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("base"), F.col("client_id").alias("slug")))
    relevant_taken = taken.join(new_rows.select("family").distinct(), "family", "left_semi")
    assigned = (new_rows.unionByName(relevant_taken)
                .groupBy("family")
                .applyInPandas(_assign_family, "customer_id string, name string, slug string"))
    return assigned.withColumn("tenant_key", F.sha2(F.concat(F.lit(prefix), F.col("slug")), 256))


def new_accounts(listing: DataFrame, registry: DataFrame) -> DataFrame:
    return active_accounts(listing, registry).join(registry.select("customer_id"), "customer_id", "left_anti")


def account_sync(registry: DataFrame, live: DataFrame, slugs: DataFrame, as_of: str) -> DataFrame:
    """The new registry: one row per account in the registry or the live list, with its change.

    ``live``: active accounts; ``slugs``: :func:`assign_slugs` for the new ones.
    Change, first that applies: added, returned, removed, renamed, unchanged.
    """
    ts = F.to_timestamp(F.lit(as_of))
    r = registry.select("customer_id", F.col("client_id").alias("r_client"), F.col("name").alias("r_name"),
                        F.col("discovered_at").alias("r_disc"), F.col("removed_at").alias("r_removed"),
                        F.lit(True).alias("in_reg"))
    lv = (live.select("customer_id", F.col("name").alias("l_name"), F.lit(True).alias("in_live"))
          .join(slugs.select("customer_id", F.col("slug").alias("new_slug")), "customer_id", "left"))
    j = r.join(lv, "customer_id", "full")
    in_reg = F.coalesce("in_reg", F.lit(False))
    in_live = F.coalesce("in_live", F.lit(False))
    change = (F.when(~in_reg, "added")
              .when(in_live & F.col("r_removed").isNotNull(), "returned")
              .when(~in_live & F.col("r_removed").isNull(), "removed")
              .when(in_live & (F.col("r_name") != F.col("l_name")), "renamed")
              .otherwise("unchanged"))
    return j.select(
        "customer_id",
        F.when(in_reg, F.col("r_client")).otherwise(F.col("new_slug")).alias("client_id"),
        F.when(in_live, F.col("l_name")).otherwise(F.col("r_name")).alias("name"),
        F.when(in_reg, F.col("r_disc")).otherwise(ts).alias("discovered_at"),
        F.when(in_live, F.lit(None).cast("timestamp")).otherwise(F.coalesce("r_removed", ts)).alias("removed_at"),
        change.alias("change"))


def client_directory(registry: DataFrame) -> DataFrame:
    """One directory entry per registry account, removed ones included."""
    return registry.select(
        F.coalesce("client_id", F.concat(F.lit("account_"), F.col("customer_id"))).alias("client_id"),
        "customer_id", "name", F.col("removed_at").isNull().alias("active"))


def merge_directory(directory: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge a fresh client directory into the existing one: the registry's entries and
    their id, account and name win, fields only the existing entries carry (such as a
    dashboard token) survive, and existing entries absent from the registry are dropped."""
    extra = [c for c in existing.columns if c not in directory.columns]
    return directory.join(existing.select("client_id", *extra), "client_id", "left")


def resolve_client_ids(df: DataFrame, aliases: DataFrame, system: str, column: str = "client_id") -> DataFrame:
    """Translate ``column`` from the id a client has in ``system`` to the canonical client
    id (``aliases``: client_id, system, alias). Ids without an alias stay as they are.
    The alias table holds one row per client and system, so it is broadcast when
    within the bound."""
    mapping = (aliases.where(F.col("system") == system)
               .select(F.col("alias").alias("_alias"), F.col("client_id").alias("_canonical")))
    j = df.join(small_side(mapping, "client_aliases"), df[column] == F.col("_alias"), "left")
    return j.withColumn(column, F.coalesce("_canonical", F.col(column))).drop("_alias", "_canonical")


BACKFILL_DATASETS = ["campaigns", "keywords", "clicks", "bidding", "conversion_actions", "creatives"]


def backfill_plan(accounts: DataFrame, stored_keywords: DataFrame, start: str, end: str,
                  datasets: list[str] | None = None) -> DataFrame:
    """Every account, date and dataset a backfill over [start, end] must load, minus
    keyword partitions already stored. Dates and datasets are generated per account
    row (``explode``), so no join enumerates the grid."""
    ds = datasets or BACKFILL_DATASETS
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    dates = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    grid = (accounts.select("customer_id", "client_id", F.explode(dates).alias("date"))
            .select("customer_id", "client_id", "date", F.explode(F.array(*[F.lit(d) for d in ds])).alias("dataset")))
    stored = (stored_keywords.where((F.col("date") >= s) & (F.col("date") <= e))
              .select("client_id", "date").distinct().withColumn("dataset", F.lit("keywords")))
    return grid.join(stored, ["client_id", "date", "dataset"], "left_anti").select(
        "customer_id", "client_id", "date", "dataset")


def conversion_audit(actions: DataFrame) -> DataFrame:
    """Non-removed conversion actions in the flat audit form with defaults filled."""
    return actions.where(F.col("status") != "REMOVED").select(
        F.col("conversion_action_id").alias("id"), "customer_id", "name", "type", "category", "status",
        "included_in_conversions", "counting_type",
        F.coalesce("attribution_model", F.lit("UNKNOWN")).alias("attribution_model"),
        F.coalesce("default_value", F.lit(0.0)).alias("default_value"),
        F.coalesce("always_use_default_value", F.lit(False)).alias("always_use_default_value"),
        "click_through_lookback_days", "view_through_lookback_days",
        F.coalesce(F.size("tag_snippets"), F.lit(0)).cast("int").alias("snippet_count"))


# Conversion actions every account is expected to have.
REQUIRED_ACTIONS = ["Loan Application Submit", "Application Start", "Account Opened", "Phone Call"]


def missing_conversion_actions(actions: DataFrame, accounts: DataFrame,
                               required: list[str] | None = None) -> DataFrame:
    """Required action names an account lacks (compared lower-cased and trimmed)."""
    req = F.array(*[F.lit(n) for n in (required or REQUIRED_ACTIONS)])
    wanted = (accounts.select("customer_id", "client_id", F.explode(req).alias("required_name"))
              .withColumn("_key", lower_trim("required_name")))
    have = (actions.where(F.col("status") != "REMOVED")
            .select("customer_id", lower_trim("name").alias("_key")).distinct())
    return wanted.join(have, ["customer_id", "_key"], "left_anti").select("customer_id", "client_id",
                                                                          "required_name")


# Roles of the tracking snippet and the name patterns tried for each, in order.
TAG_ROLES = {
    "application": ["application submit", "application"],
    "lead": ["lead"],
    "call": ["call"],
}


def conversion_tag_catalog(actions: DataFrame, roles: dict[str, list[str]] | None = None) -> DataFrame:
    """Per account: the conversion id from its site tags (else the account id without
    dashes) and, per role, the first matching action and its label."""
    roles = roles or TAG_ROLES
    snippets = actions.select("customer_id", "conversion_action_id",
                              F.posexplode("tag_snippets").alias("pos", "s"))
    ids = (snippets.withColumn("_id", F.regexp_extract(F.concat_ws(
        "\n", "s.global_site_tag", "s.page_header", "s.event_snippet"), r"AW-(\d+)", 1))
           .where(F.col("_id") != "")
           .groupBy("customer_id")
           .agg(F.min(F.struct("conversion_action_id", "pos", "_id"))["_id"].alias("_found")))
    customers = actions.select("customer_id").distinct()
    role_rows = F.array(*[F.struct(F.lit(role).alias("role"), F.lit(i).alias("pi"), F.lit(p).alias("pattern"))
                          for role, pats in roles.items() for i, p in enumerate(pats)])
    matches = (actions.select("customer_id", "conversion_action_id", F.lower("name").alias("_name"),
                              F.explode(role_rows).alias("r"))
               .where(F.col("_name").contains(F.col("r.pattern")))
               .groupBy("customer_id", F.col("r.role").alias("role"))
               .agg(F.min(F.struct(F.col("r.pi").alias("pi"), "conversion_action_id"))["conversion_action_id"]
                    .alias("conversion_action_id")))
    labels = (snippets.withColumn("_label", F.regexp_extract(F.col("s.event_snippet"), r"AW-\d+/([^'\"]*)['\"]", 1))
              .where(F.col("_label") != "")
              .groupBy("conversion_action_id")
              .agg(F.min(F.struct("pos", "_label"))["_label"].alias("label")))
    all_roles = customers.select("customer_id", F.explode(F.array(*[F.lit(r) for r in roles])).alias("role"))
    out = (all_roles.join(ids, "customer_id", "left")
           .join(matches, ["customer_id", "role"], "left")
           .join(labels, "conversion_action_id", "left"))
    return out.select("customer_id",
                      F.coalesce("_found", F.regexp_replace("customer_id", "-", "")).alias("conversion_id"),
                      "role", "conversion_action_id", "label")


# ---------------------------------------------------------------- jobs over stored tables

def active_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_accounts(t.account_listing, t.account_registry)


def assign_slugs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assign_slugs(new_accounts(t.account_listing, t.account_registry), t.account_registry)


def seed_registry(mapping: DataFrame, listing: DataFrame, as_of: str) -> DataFrame:
    """A first registry from a configured account mapping (customer_id, client_id): the
    listed name where the account is listed, else the client id, discovered at ``as_of``."""
    names = listing.select("customer_id", F.col("name").alias("_listed"))
    return (mapping.join(names, "customer_id", "left")
            .select("customer_id", "client_id", F.coalesce("_listed", "client_id").alias("name"),
                    F.to_timestamp(F.lit(as_of)).alias("discovered_at"),
                    F.lit(None).cast("timestamp").alias("removed_at")))


def sync_registry(spark: SparkSession, registry: DataFrame, listing: DataFrame, campaign_report: DataFrame,
                  social_report: DataFrame, as_of: str, store: str, seed: DataFrame | None = None) -> DataFrame:
    """The daily registry reconciliation with its side outputs, stored under ``store``.

    Refuses an empty live list (it would mark every account removed). The new
    registry is written as a new version folder ``registry/version=<as_of>``; writing
    fails if that version exists, so the version being read is never overwritten.
    The changed rows go to ``registry_changes`` for notification, and the client
    directory and month manifest are rebuilt from the new version. Returns the stored
    new registry with its change column. An empty registry is first seeded from the
    ``seed`` mapping when one is given.
    """
    if seed is not None and registry.isEmpty():
        registry = seed_registry(seed, listing, as_of)
    live = active_accounts(listing, registry)
    if live.isEmpty():
        raise ValueError("the live account list is empty; refusing to mark every account removed")
    slugs = assign_slugs(new_accounts(listing, registry), registry)
    synced = account_sync(registry, live, slugs, as_of)
    version = "version=" + "".join(ch for ch in as_of if ch.isdigit())
    path = {name: f"{store.rstrip('/')}/{name}/{version}"
            for name in ("registry", "registry_changes", "client_directory", "month_manifest")}
    synced.write.mode("errorifexists").parquet(path["registry"])
    stored = spark.read.parquet(path["registry"])
    stored.where(F.col("change") != "unchanged").write.mode("errorifexists").parquet(path["registry_changes"])
    new_registry = stored.drop("change")
    client_directory(new_registry).write.mode("errorifexists").parquet(path["client_directory"])
    (month_manifest(campaign_daily_micros(campaign_report, new_registry), social_report)
     .write.mode("errorifexists").parquet(path["month_manifest"]))
    return stored


def account_sync_job(spark: SparkSession, root: str, as_of: str = "2026-04-01 08:00:00") -> DataFrame:
    t = Tables(spark, root)
    return sync_registry(spark, t.account_registry, t.account_listing, t.campaign_report, t.social_report, as_of,
                         new_run_folder(spark, "account_sync"))


def client_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return client_directory(Tables(spark, root).account_registry)


def backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backfill_plan(active_accounts(t.account_listing, t.account_registry), t.keyword_report,
                         "2026-03-01", "2026-03-31")




def missing_conversion_actions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_conversion_actions(t.conversion_actions, active_accounts(t.account_listing, t.account_registry))


def conversion_tag_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return conversion_tag_catalog(Tables(spark, root).conversion_actions)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTIVE_ACCOUNTS_CTE = """
active AS (
    SELECT l.customer_id, coalesce(m.client_id, 'account_' || l.customer_id) AS client_id, l.name
    FROM account_listing l
    LEFT JOIN (SELECT customer_id, min(client_id) AS client_id FROM account_registry
               WHERE client_id IS NOT NULL GROUP BY customer_id) m USING (customer_id)
    WHERE l.status = 'ENABLED' AND NOT l.manager)"""

ACTIVE_ACCOUNTS_SQL = "WITH " + ACTIVE_ACCOUNTS_CTE + "\nSELECT * FROM active"

CLIENT_DIRECTORY_SQL = """
SELECT coalesce(client_id, 'account_' || customer_id) AS client_id, customer_id, name, removed_at IS NULL AS active
FROM account_registry"""

BACKFILL_PLAN_SQL = "WITH " + ACTIVE_ACCOUNTS_CTE + """,
grid AS (
    SELECT a.customer_id, a.client_id, CAST(d.date AS DATE) AS date, ds.dataset
    FROM active a,
         (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS date) d,
         (SELECT unnest(['campaigns', 'keywords', 'clicks', 'bidding', 'conversion_actions', 'creatives'])
              AS dataset) ds)
SELECT * FROM grid g
WHERE NOT (g.dataset = 'keywords' AND EXISTS (
    SELECT 1 FROM keyword_report k WHERE k.client_id = g.client_id AND k.date = g.date))"""

CONVERSION_AUDIT_SQL = """
SELECT conversion_action_id AS id, customer_id, name, type, category, status, included_in_conversions,
       counting_type, coalesce(attribution_model, 'UNKNOWN') AS attribution_model,
       coalesce(default_value, 0.0) AS default_value, coalesce(always_use_default_value, false)
           AS always_use_default_value,
       click_through_lookback_days, view_through_lookback_days,
       CAST(coalesce(len(tag_snippets), 0) AS INT) AS snippet_count
FROM conversion_actions WHERE status <> 'REMOVED'"""

MISSING_CONVERSION_ACTIONS_SQL = "WITH " + ACTIVE_ACCOUNTS_CTE + r""",
req AS (SELECT unnest(['Loan Application Submit', 'Application Start', 'Account Opened', 'Phone Call'])
            AS required_name)
SELECT a.customer_id, a.client_id, r.required_name FROM active a, req r
WHERE NOT EXISTS (
    SELECT 1 FROM conversion_actions c
    WHERE c.customer_id = a.customer_id AND c.status <> 'REMOVED'
      AND lower(regexp_replace(c.name, '^\s+|\s+$', '', 'g'))
          = lower(regexp_replace(r.required_name, '^\s+|\s+$', '', 'g')))"""

CONVERSION_TAG_CATALOG_SQL = r"""
WITH snippets AS (
    SELECT customer_id, conversion_action_id, s.pos, s.snip
    FROM (SELECT customer_id, conversion_action_id,
                 unnest(list_zip(range(len(tag_snippets)), tag_snippets)) AS z
          FROM conversion_actions WHERE tag_snippets IS NOT NULL),
         LATERAL (SELECT z[1] AS pos, z[2] AS snip) s),
ids AS (
    SELECT customer_id, arg_min(cid, (conversion_action_id, pos)) AS found FROM (
        SELECT *, regexp_extract(concat_ws(chr(10), snip.global_site_tag, snip.page_header, snip.event_snippet), 'AW-(\d+)', 1) AS cid FROM snippets)
    WHERE cid <> '' GROUP BY customer_id),
roles AS (SELECT * FROM (VALUES ('application', 0, 'application submit'), ('application', 1, 'application'),
                                ('lead', 0, 'lead'), ('call', 0, 'call')) AS t(role, pi, pattern)),
matches AS (
    SELECT c.customer_id, r.role, arg_min(c.conversion_action_id, (r.pi, c.conversion_action_id)) AS conversion_action_id
    FROM conversion_actions c JOIN roles r ON contains(lower(c.name), r.pattern)
    GROUP BY ALL),
labels AS (
    SELECT conversion_action_id, arg_min(label, pos) AS label FROM (
        SELECT *, regexp_extract(snip.event_snippet, 'AW-\d+/([^''"]*)[''"]', 1) AS label FROM snippets)
    WHERE label <> '' GROUP BY ALL),
customers AS (SELECT DISTINCT customer_id FROM conversion_actions)
SELECT c.customer_id, coalesce(i.found, replace(c.customer_id, '-', '')) AS conversion_id, r.role,
       m.conversion_action_id, l.label
FROM customers c CROSS JOIN (SELECT DISTINCT role FROM roles) r
LEFT JOIN ids i ON i.customer_id = c.customer_id
LEFT JOIN matches m ON m.customer_id = c.customer_id AND m.role = r.role
LEFT JOIN labels l ON l.conversion_action_id = m.conversion_action_id"""
