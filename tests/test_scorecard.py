"""Ranks, bins and risk reports against plain versions, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from loanlake.functions.cleaning import read_number
from loanlake.operators import loans, risk, scorecard
from loanlake.plans import jobs
from loanlake.sources import tables
from loanlake.sources.storage import replace_table


@pytest.fixture(scope="module")
def features(spark):
    """Ties, NULLs, an outlier, a constant and a feature known in one row only."""
    chosen = random.Random(1)
    rows = [(float(chosen.randrange(9)), None if i % 7 == 0 else chosen.random() ** 9 * 1e9, 5.0, 1.0 if i == 3 else None,
             float(i % 2), int(chosen.random() < 0.3)) for i in range(400)]
    frame = pd.DataFrame(rows, columns=["a", "b", "constant", "once", "flag", "label"])
    return frame, spark.createDataFrame(rows, "a double, b double, constant double, once double, flag double, label int").repartition(7)


def test_rank_correlations_match_pandas(features):
    frame, table = features
    columns = ["a", "b", "constant", "once", "flag"]
    ranks = frame[columns].rank()
    found = {(r.feature_a, r.feature_b): r for r in scorecard.rank_correlations(table, columns).collect()}
    assert len(found) == 10
    for (a, b), row in found.items():
        both = ranks[[a, b]].dropna()
        assert a < b and row.rows == len(both)
        if len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2:
            assert row.rank_correlation is None
        else:
            assert math.isclose(row.rank_correlation, both[a].corr(both[b]), abs_tol=1e-9)


def test_rank_correlations_add_up_over_parts(features, spark):
    """Pairs are summed in parts, whose means differ; a table without rows still has every pair."""
    frame, table = features
    columns = ["a", "b", "flag"]
    ordered = table.orderBy("a").select(*columns).coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    try:
        found = {(r.feature_a, r.feature_b): r.rank_correlation for r in scorecard.rank_correlations(ordered, columns).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    ranks = frame[columns].rank()
    for (a, b), value in found.items():
        both = ranks[[a, b]].dropna()
        assert math.isclose(value, both[a].corr(both[b]), abs_tol=1e-9)
    none = scorecard.rank_correlations(table.where("false"), columns).collect()
    assert [(r.rows, r.rank_correlation) for r in none] == [(0, None)] * 3


def test_all_rank_correlations_come_from_one_pass(features, capsys):
    """The ranks are read once, however many pairs of columns there are."""
    _, table = features
    columns = [f"c{i:02d}" for i in range(12)]
    found = scorecard.rank_correlations(table.select(*(table["a"].alias(c) for c in columns)), columns)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert found.count() == 66


def test_evidence_bins_match_a_plain_version(features):
    frame, table = features
    columns = ["a", "b", "constant", "once", "flag"]
    rows = scorecard.evidence_bins(table, columns).toPandas()
    good, bad = (frame["label"] == 0).sum(), (frame["label"] == 1).sum()
    for feature in columns:
        values = sorted(frame[feature].dropna())
        edges = [values[-(-j * len(values) // 10) - 1] for j in range(1, 11)]
        bins = frame[feature].map(lambda v: 0 if math.isnan(v) else next(j for j, e in enumerate(edges, 1) if v <= e))
        own = rows[rows["feature"] == feature].set_index("bin")
        assert sorted(own.index) == sorted(bins.unique())
        information = 0.0
        for number, part in frame.groupby(bins):
            g, b = (max(0.0001, (part["label"] == k).sum() / n) for k, n in ((0, good), (1, bad)))
            information += (g - b) * math.log(g / b)
            assert own.loc[number, "labels"] == len(part) and math.isclose(own.loc[number, "woe"], math.log(g / b), abs_tol=1e-9)
            assert number == 0 or own.loc[number, "upper_edge"] == edges[number - 1]
        assert all(math.isclose(v, information, abs_tol=1e-9) for v in own["information_value"])


def test_later_months_change_no_earlier_figures(spark, data_dir):
    silver = jobs._silver_latest(spark, str(data_dir / "sf0.001"))
    until = dt.date(2025, 3, 1)
    for report in (risk.expected_exposure, risk.loss_provisions, risk.behaviour_features):
        whole = report(silver).where(f"snapshot_date <= date'{until}'")
        early = report(silver.where(f"snapshot_date <= date'{until}'"))
        order = ["snapshot_date", whole.columns[0] if whole.columns[0] != "snapshot_date" else "bucket"]
        pd.testing.assert_frame_equal(*(f.toPandas().sort_values(order).reset_index(drop=True) for f in (whole, early)))


def test_loans_as_known_on_a_date_equal_a_build_from_the_extracts_until_then(spark, data_dir):
    ledger = tables.read_ledger(spark, str(data_dir / "odd" / "lms_loan_daily.parquet"))
    when = dt.datetime(2024, 9, 15, 12)
    known = loans.as_known(loans.loan_history(ledger), when)
    built = loans.silver_loan_daily_latest(ledger.where(ledger.extract_ts <= when)).select(*known.columns)
    assert known.count() > 0 and known.exceptAll(built).isEmpty() and built.exceptAll(known).isEmpty()


def test_only_decimal_text_is_a_number(spark):
    texts = ["12f", "0x1p3", "34d", "NaN", "1e3", " 4.0 ", "-.5", "+7.", "", ".", None, "1 2", "Infinity"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(read_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [None, None, None, None, 1000.0, 4.0, -0.5, 7.0, None, None, None, None, None]


def test_csv_feeds_keep_every_value_and_find_columns_by_name(spark, scratch_dir):
    # Odd names on purpose: they hold what CSV files treat specially.
    odd = ["two\nlines", 'a "quoted" name', "back\\slash\\", " spaces ", "comma, too", "N/A", "é\r\nü", '"', "\\\"", None]
    rows = [(f"C{i}", name, "30", None, "x", dt.date(2024, 1, 1)) for i, name in enumerate(odd)]
    feed = spark.createDataFrame(rows, "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date date")
    path = f"{scratch_dir}/attributes.csv"
    replace_table(feed.where("Customer_ID < 'C5'").coalesce(1), f"{path}/first", "csv")
    replace_table(feed.where("Customer_ID >= 'C5'").select(*reversed(feed.columns)).coalesce(1), f"{path}/second", "csv")
    back = tables.read_attributes(spark, path, "csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
