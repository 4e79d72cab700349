"""Jobs whose result no SQL states, checked against brute-force Python versions
on the small tables (whole tables, no sampling), or against their error bounds."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from loanlake import schemas
from loanlake.functions import delinquency as D
from loanlake.plans import jobs
from loanlake.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _pdf(spark, source, table):
    return tables.Sources(spark, source).__getattribute__(table)().toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_union_find(spark, data_dir, folder):
    source = str(data_dir / folder)
    attrs = _pdf(spark, source, "attributes")
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_token = defaultdict(set)
    for cid, name, ssn in attrs[["Customer_ID", "Name", "SSN"]].itertuples(index=False):
        if isinstance(ssn, str) and re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", ssn.strip()):
            by_token["s" + ssn.strip()].add(cid)
        if isinstance(name, str):
            n = re.sub(r"\s+", " ", name.strip()).lower()
            if n:
                by_token["n" + n].add(cid)
    for ids in by_token.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    expected = {cid: (min(ids), len(ids)) for ids in members.values() if len(ids) >= 2 for cid in ids}
    got = {r["Customer_ID"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.identity_clusters(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_bucket_forecast_matches_matrix_powers(spark, data_dir, folder):
    source = str(data_dir / folder)
    dist = jobs.delinquency_bucket_distribution(spark, source).toPandas()
    rates = jobs.roll_rate_matrix(spark, source).toPandas()
    start = dist[dist["snapshot_date"] == pd.Timestamp("2025-12-01").date()].set_index("bucket")["share"]
    buckets = sorted(set(start.index) | set(rates["from_bucket"]) | set(rates["to_bucket"]))
    idx = {b: i for i, b in enumerate(buckets)}
    m = np.zeros((len(buckets), len(buckets)))
    for f, t, s in rates[["from_bucket", "to_bucket", "share"]].itertuples(index=False):
        m[idx[f], idx[t]] = s
    for b in buckets:
        if m[idx[b]].sum() == 0:
            m[idx[b], idx[b]] = 1.0
    state = np.array([start.get(b, 0.0) for b in buckets])
    expected = {}
    for step in range(1, 13):
        state = state @ m
        expected.update({(step, b): state[idx[b]] for b in buckets})
    got = {(r["step"], r["bucket"]): r["share"] for r in jobs.delinquency_forecast_12m(spark, source).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-9) for k in got)


def test_distinct_customers_within_five_percent(spark, data_dir):
    source = str(data_dir / "sf0.01")
    ledger = _pdf(spark, source, "ledger")
    ledger = ledger[ledger["snapshot_date"].notna() & ledger["Customer_ID"].notna()]
    ledger = ledger[[d.day == 1 for d in ledger["snapshot_date"]]]
    exact = ledger.groupby("snapshot_date")["Customer_ID"].nunique()
    got = {r[0]: r[1] for r in jobs.distinct_customers_by_month_approx(spark, source).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in got)


def _rank_ok(values, reported, q, slack):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    if n == 0:
        return reported is None
    lo = np.searchsorted(values, reported, side="left")
    hi = np.searchsorted(values, reported, side="right")
    return hi > lo and (lo - slack <= q * n <= hi + slack)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_quantiles_within_rank_error(spark, data_dir, folder):
    source = str(data_dir / folder)
    feats = jobs.gold_feature_store(spark, source).toPandas()
    qs = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    for r in jobs.feature_quantiles_approx(spark, source).collect():
        values = feats[r["feature"]].dropna().astype(float)
        for name, q in qs.items():
            assert _rank_ok(values, r[name], q, 0.01 * len(values)), (r["feature"], name)


def test_dpd_quantiles_within_rank_error(spark, data_dir):
    source = str(data_dir / "sf0.01")
    silver = jobs._silver_latest(spark, source).toPandas()
    late = silver[silver["dpd"].notna() & (silver["dpd"] > 0)]
    for r in jobs.dpd_quantiles_by_mob_approx(spark, source).collect():
        values = late[late["mob"] == r["mob"]]["dpd"]
        assert r["late_rows"] == len(values)
        for name, q in (("p50_dpd", 0.5), ("p90_dpd", 0.9)):
            assert _rank_ok(values, r[name], q, 0.01 * len(values) + 1), (r["mob"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_meet_their_bounds(spark, data_dir, folder):
    source = str(data_dir / folder)
    ledger = _pdf(spark, source, "ledger")
    n = len(ledger)
    exact = ledger["Customer_ID"].dropna().value_counts()
    got = {r["Customer_ID"]: r["rows"] for r in jobs.heavy_hitter_customers_approx(spark, source).collect()}
    assert set(exact[exact >= 0.01 * n].index) <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)
    assert got, "the skewed borrower must be found"


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_drift_psi_matches_pandas(spark, data_dir, folder):
    source = str(data_dir / folder)
    dated = jobs.feature_store_dated(spark, source).toPandas()
    dated = dated[dated["snapshot_date"].notna()]
    year = dated["snapshot_date"].map(lambda d: d.year)
    got = {(r["feature"], r["snapshot_date"]): (r["rows"], r["psi"]) for r in jobs.feature_drift_psi(spark, source).collect()}
    expected = {}
    for feature in [c for c in dated.columns if c not in ("Customer_ID", "snapshot_date")]:
        values = dated[feature].astype(float)
        base = values[year == 2023]
        sorted_base = np.sort(base.dropna().to_numpy())
        n = len(sorted_base)
        edges = [sorted_base[math.ceil(k * n / 10) - 1] for k in range(1, 10)] if n else []

        def bins(v):
            return v.map(lambda x: -1 if pd.isna(x) else sum(1 for e in edges if x > e))

        e_share = bins(base).value_counts() / len(base)
        for d, month in values[year > 2023].groupby(dated["snapshot_date"][year > 2023]):
            a_share = bins(month).value_counts() / len(month)
            psi = 0.0
            for b in range(-1, 10):
                a = max(a_share.get(b, 0.0), 1e-4)
                e = max(e_share.get(b, 0.0), 1e-4)
                psi += (a - e) * math.log(a / e)
            expected[(feature, d)] = (len(month), psi)
    assert got.keys() == expected.keys()
    for k, (rows, psi) in expected.items():
        assert got[k][0] == rows and math.isclose(got[k][1], psi, rel_tol=1e-6, abs_tol=1e-9), k


def test_customers_with_only_undated_rows_are_profiled_too(spark, data_dir):
    from loanlake.operators import customers
    source = str(data_dir / "odd")
    profile = customers.profile_with_undated(jobs.feature_store_dated(spark, source))
    ids = {r[0] for r in jobs.gold_feature_store(spark, source).select("Customer_ID").distinct().collect()} - {None}
    assert sorted(r[0] for r in profile.select("Customer_ID").collect()) == sorted(ids)
    assert profile.where("snapshot_date IS NULL").count() > 0


def test_default_model_beats_chance_on_held_out_rows(spark, data_dir):
    source = str(data_dir / "sf0.01")
    report = {r["name"]: r["value"] for r in jobs.default_model_training(spark, source).collect()}
    assert report["training_rows"] > 0
    assert 0.0 <= report["test_auc_roc"] <= 1.0 and report["test_auc_roc"] > 0.5
    scores = jobs.default_model_scoring(spark, source)
    customers = jobs.gold_feature_store(spark, source).select("Customer_ID").where("Customer_ID IS NOT NULL").distinct()
    assert scores.count() == customers.count()
    probs = [r[0] for r in scores.select("default_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_attribute_history_merge_is_idempotent_and_incremental(spark, data_dir):
    from pyspark.sql import functions as F

    from loanlake.operators import customers
    source = str(data_dir / "odd")
    attrs = tables.Sources(spark, source).attributes()
    full = customers.attribute_history(attrs)
    early = attrs.where(F.col("snapshot_date") < F.lit("2024-06-01"))
    late = attrs.where((F.col("snapshot_date") >= F.lit("2024-06-01")) | F.col("snapshot_date").isNull())
    merged = customers.merge_attribute_history(customers.attribute_history(early), late)
    key = ["Customer_ID", "valid_from"]

    def rows(df):
        return sorted((tuple(r) for r in df.select(*full.columns).collect()),
                      key=lambda r: tuple((v is None, str(v)) for v in r))

    assert rows(merged) == rows(full)
    assert rows(customers.merge_attribute_history(merged, late)) == rows(full)
    assert full.groupBy(*key).count().where("count > 1").count() == 0


def test_late_attribute_snapshots_give_the_same_history_as_a_rebuild(spark, tmp_path):
    # Made-up feed: a customer named A in January to March, and a late B for February.
    def feed(names):
        rows = [("CID-0000000A", name, "31" if name == "B" else "30", None, None, dt.date(2024, month, 1)) for month, name in names]
        spark.createDataFrame(rows, schemas.ATTRIBUTES).write.mode("overwrite").parquet(f"{tmp_path}/raw/features_attributes.parquet")
        found = jobs.customer_attributes_scd2(spark, f"{tmp_path}/raw", target=f"{tmp_path}/history")
        return [(r["Name"], r["valid_from"].month, r["is_current"]) for r in found.orderBy("valid_from").collect()]

    assert feed([(1, "A"), (2, "A"), (3, "A")]) == [("A", 1, True)]
    for _ in range(2):  # the second time changes nothing
        assert feed([(2, "B")]) == [("A", 1, False), ("B", 2, False), ("A", 3, True)]


def test_bucket_names_cover_every_dpd(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (29,), (30,), (59,), (60,), (89,), (90,), (400,)], "dpd int")
    assert [r[0] for r in df.select(D.dpd_bucket("dpd")).collect()] == \
        ["unknown", "current", "1-29", "1-29", "30-59", "30-59", "60-89", "60-89", "90+", "90+"]


def test_identity_clusters_resolve_a_long_chain(spark):
    import datetime as dt

    from loanlake import schemas
    from loanlake.operators import identity
    # Made-up customers: neighbours in a chain share an SSN or a name, alternately.
    rows = []
    for i in range(65):
        ssn = f"900-00-{i // 2:04d}" if i % 2 == 0 else f"900-00-{(i - 1) // 2:04d}"
        name = f"Person {(i + 1) // 2}"
        rows.append((f"CID-{i:08X}", name, "40", ssn, "Chef", dt.date(2023, 1, 1)))
    rows.append(("CID-FFFFFFFF", "Nobody Else", "40", "bad-ssn", "Chef", dt.date(2023, 1, 1)))
    out = identity.identity_clusters(spark.createDataFrame(rows, schemas.ATTRIBUTES)).collect()
    assert {r["Customer_ID"] for r in out} == {f"CID-{i:08X}" for i in range(65)}
    assert {(r["cluster_id"], r["cluster_size"]) for r in out} == {("CID-00000000", 65)}


def test_backtest_report_matches_exact_metrics(spark, data_dir):
    import datetime as dt

    from loanlake.operators import model
    source = str(data_dir / "sf0.01")
    scores = model.out_of_time_scores(jobs.point_in_time_training_set(spark, source), dt.date(2025, 1, 1))
    pdf = scores.toPandas()
    assert (pdf["snapshot_date"] >= dt.date(2025, 1, 1)).all() and len(pdf) > 0
    report = {r["snapshot_date"]: r for r in model.backtest_report(scores).collect()}
    assert set(report) == set(pdf["snapshot_date"])
    for month, g in pdf.groupby("snapshot_date"):
        r = report[month]
        assert r["labels"] == len(g) and r["bad"] == int(g["label"].sum())
        assert math.isclose(r["mean_predicted"], g["probability"].mean(), rel_tol=1e-9)
        pos, neg = g[g["label"] == 1]["probability"].to_numpy(), g[g["label"] == 0]["probability"].to_numpy()
        if len(pos) == 0 or len(neg) == 0:
            assert r["auc_roc"] is None
            continue
        exact = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert abs(r["auc_roc"] - exact) <= 0.01, (month, r["auc_roc"], exact)
