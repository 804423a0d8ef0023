"""Account registry jobs on hand-built accounts, against a plain-Python statement of
the slug rule and the reconciliation law."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile

import pytest

from adtally.operators.accounts import account_sync, active_accounts, assign_slugs, new_accounts, sync_registry

REGISTRY = "customer_id string, client_id string, name string, discovered_at timestamp, removed_at timestamp"
LISTING = "customer_id string, name string, manager boolean, status string, currency_code string, time_zone string"


def _slug_brute(name: str) -> str:
    s = name.lower()
    s = re.sub(r"[ \-]", "_", s)
    s = "".join(ch for ch in s if ch == "_" or ch.isalnum())
    s = re.sub(r"_+", "_", s).strip("_")
    return s[:30]


def _assign_brute(accounts: list[tuple[str, str]], taken: set[str], prefix: str = "tenant-") -> dict:
    taken = set(taken)
    out = {}
    for cid, name in sorted(accounts):
        base = _slug_brute(name)
        chosen = None
        if base not in taken:
            chosen = base
        else:
            for n in range(2, 100):
                cand = base[:30 - len(f"_{n}")] + f"_{n}"
                if cand not in taken:
                    chosen = cand
                    break
        if chosen is not None:
            taken.add(chosen)
        key = hashlib.sha256((prefix + chosen).encode()).hexdigest() if chosen is not None else None
        out[cid] = (chosen, key)
    return out


def test_assign_slugs_matches_the_sequential_rule(spark):
    t0 = dt.datetime(2025, 1, 1)
    long = "Very Long Credit Union Name That Goes On And On"
    registry = [("1", "first_bank", "First Bank", t0, None),
                ("2", "first_bank_2", "First Bank Two", t0, None),
                ("3", _slug_brute(long), long, t0, None),
                ("4", None, "Unmapped", t0, None)]
    # new accounts, made up for the test: colliding names, a long name, accents and punctuation
    new = [("10", "First Bank"), ("11", "first-bank"), ("12", "FIRST  bank!"), ("13", long),
           ("14", long + " Again"), ("15", "Caja Española de Crédito"), ("16", "___"), ("17", "Ünïcode Ünion")]
    listing = [(c, n, False, "ENABLED", "USD", "UTC") for c, n in new] + [("1", "First Bank", False, "ENABLED", "USD", "UTC")]
    reg_df = spark.createDataFrame(registry, REGISTRY)
    lst_df = spark.createDataFrame(listing, LISTING)
    got = {r["customer_id"]: (r["slug"], r["tenant_key"])
           for r in assign_slugs(new_accounts(lst_df, reg_df), reg_df).collect()}
    want = _assign_brute(new, {r[1] for r in registry if r[1] is not None})
    assert got == want


def test_sync_is_idempotent_and_refuses_an_empty_live_list(spark):
    t0 = dt.datetime(2025, 1, 1)
    as_of = "2026-04-01 08:00:00"
    registry = spark.createDataFrame([
        ("1", "alpha", "Alpha", t0, None),                     # stays, renamed
        ("2", "beta", "Beta", t0, None),                       # disappears: removed
        ("3", "gamma", "Gamma", t0, dt.datetime(2025, 6, 1)),  # was removed, returns
        ("4", "delta", "Delta", t0, dt.datetime(2025, 6, 1)),  # stays removed
    ], REGISTRY)
    listing = spark.createDataFrame([
        ("1", "Alpha Bank", False, "ENABLED", "USD", "UTC"),
        ("3", "Gamma", False, "ENABLED", "USD", "UTC"),
        ("5", "Epsilon", False, "ENABLED", "USD", "UTC"),       # new
        ("6", "Zeta", True, "ENABLED", "USD", "UTC"),           # a manager account: not live
    ], LISTING)

    def run(reg):
        live = active_accounts(listing, reg)
        return account_sync(reg, live, assign_slugs(new_accounts(listing, reg), reg), as_of)

    first = run(registry)
    changes = {r["customer_id"]: r["change"] for r in first.collect()}
    assert changes == {"1": "renamed", "2": "removed", "3": "returned", "4": "unchanged", "5": "added"}
    second = run(first.drop("change"))
    assert {r["change"] for r in second.collect()} == {"unchanged"}
    assert sorted(map(tuple, second.drop("change").collect())) == sorted(map(tuple, first.drop("change").collect()))

    store = tempfile.mkdtemp(prefix="registry-test-")
    empty = listing.where("false")
    campaign_report = spark.createDataFrame([], "customer_id string, campaign struct<id: bigint>, "
                                                "segments struct<date: string, device: string>, landed_at timestamp")
    with pytest.raises(ValueError):
        sync_registry(spark, registry, empty, campaign_report, campaign_report, as_of, store)
    assert os.listdir(store) == []


def test_directory_merge_keeps_extra_fields_and_drops_unknown_clients(spark):
    from adtally.operators.accounts import merge_directory

    directory = spark.createDataFrame([("a", "1", "Alpha Bank", True), ("b", "2", "Beta", False)],
                                      "client_id string, customer_id string, name string, active boolean")
    # made-up dashboard tokens for the test
    existing = spark.createDataFrame([("a", "Old Alpha", "tok-a"), ("z", "Gone", "tok-z")],
                                     "client_id string, name string, token string")
    got = sorted(tuple(r) for r in merge_directory(directory, existing).collect())
    assert got == [("a", "1", "Alpha Bank", True, "tok-a"), ("b", "2", "Beta", False, None)]


def test_resolve_client_ids(spark):
    from adtally.operators.accounts import resolve_client_ids

    aliases = spark.createDataFrame([("acme", "warehouse", "acme_fcu"), ("acme", "ads", "1234")],
                                    "client_id string, system string, alias string")
    df = spark.createDataFrame([("acme_fcu", 1), ("other", 2)], "client_id string, v int")
    got = sorted(tuple(r) for r in resolve_client_ids(df, aliases, "warehouse").collect())
    assert got == [("acme", 1), ("other", 2)]


def test_seeding_an_empty_registry(spark):
    from adtally.operators.accounts import seed_registry

    mapping = spark.createDataFrame([("1", "alpha"), ("9", "zeta")], "customer_id string, client_id string")
    listing = spark.createDataFrame([("1", "Alpha Bank", False, "ENABLED", "USD", "UTC")], LISTING)
    got = sorted((r["customer_id"], r["client_id"], r["name"], r["removed_at"])
                 for r in seed_registry(mapping, listing, "2026-04-01 08:00:00").collect())
    assert got == [("1", "alpha", "Alpha Bank", None), ("9", "zeta", "zeta", None)]
