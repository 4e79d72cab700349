"""Table writes, month reruns, upserts and streaming restarts, in fresh folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.operators import loans
from loanlake.plans import backfill, merge
from loanlake.sources import tables
from loanlake.sources.storage import read_table, replace_table, write_partitioned
from loanlake.streaming import ledger_stream

D = dt.date


def _ledger(spark, data_dir, folder="sf0.001"):
    return tables.read_ledger(spark, tables.table_path(str(data_dir / folder), tables.LEDGER_TABLE))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_month_rerun_replaces_only_its_months(spark, data_dir, scratch_dir):
    ledger = _ledger(spark, data_dir)
    path = scratch_dir + "/bronze"
    backfill.ingest_bronze_ledger(ledger, path, "2023-01-01", "2025-12-01")
    before = read_table(spark, path, schemas.LEDGER).groupBy("snapshot_date").count()
    before_counts = {r[0]: r[1] for r in before.collect()}
    # Rerun one month from a source that lost half of that month's rows.
    month = D(2024, 6, 1)
    thinner = ledger.where((F.col("snapshot_date") != F.lit(month)) | (F.hash("loan_id", "extract_ts") % 2 == 0))
    backfill.ingest_bronze_ledger(thinner, path, "2024-06-01", "2024-06-30")
    after = {r[0]: r[1] for r in read_table(spark, path, schemas.LEDGER).groupBy("snapshot_date").count().collect()}
    expected_month = thinner.where(F.col("snapshot_date") == F.lit(month)).count()
    assert after[month] == expected_month < before_counts[month]
    assert {m: c for m, c in after.items() if m != month} == {m: c for m, c in before_counts.items() if m != month}


def test_rerun_with_same_input_changes_nothing(spark, data_dir, scratch_dir):
    ledger = _ledger(spark, data_dir)
    path = scratch_dir + "/bronze"
    backfill.ingest_bronze_ledger(ledger, path, "2023-01-01", "2025-12-01")
    first = _rows(read_table(spark, path, schemas.LEDGER))
    backfill.ingest_bronze_ledger(ledger, path, "2023-01-01", "2025-12-01")
    assert _rows(read_table(spark, path, schemas.LEDGER)) == first


def test_month_that_becomes_empty_is_cleared(spark, data_dir, scratch_dir):
    ledger = _ledger(spark, data_dir)
    path = scratch_dir + "/bronze"
    backfill.ingest_bronze_ledger(ledger, path, "2023-01-01", "2025-12-01")
    gone = D(2023, 3, 1)
    backfill.ingest_bronze_ledger(ledger.where(F.col("snapshot_date") != F.lit(gone)), path, "2023-01-01", "2023-04-01")
    months = {r[0] for r in read_table(spark, path, schemas.LEDGER).select("snapshot_date").distinct().collect()}
    assert gone not in months and D(2023, 2, 1) in months and D(2025, 12, 1) in months


def test_whole_table_replaced_even_by_empty_frame(spark, data_dir, scratch_dir):
    src = tables.Sources(spark, str(data_dir / "sf0.001"))
    path = scratch_dir + "/attributes"
    replace_table(src.attributes(), path)
    assert read_table(spark, path, schemas.ATTRIBUTES).count() == src.attributes().count()
    replace_table(src.attributes().where(F.lit(False)), path)
    assert read_table(spark, path, schemas.ATTRIBUTES).count() == 0


def test_one_definition_rerun_leaves_the_others(spark, data_dir, scratch_dir):
    src = tables.Sources(spark, str(data_dir / "sf0.001"))
    silver = loans.silver_loan_daily(src.ledger())
    path = scratch_dir + "/labels"
    write_partitioned(loans.label_store_multi(silver, src.label_definitions()), path, ["label_def", "snapshot_date"])
    before = read_table(spark, path, schemas.LABEL_STORE).groupBy("label_def").count().collect()
    write_partitioned(loans.label_store(silver, 30, 6), path, ["label_def", "snapshot_date"])
    after = read_table(spark, path, schemas.LABEL_STORE).groupBy("label_def").count().collect()
    assert sorted(before) == sorted(after)
    assert len(before) == src.label_definitions().count()


def test_backfill_resumes_and_reruns_idempotently(spark, data_dir, scratch_dir):
    source = str(data_dir / "sf0.001")
    layout = backfill.run_backfill(spark, source, scratch_dir + "/mart")
    counts = _rows(backfill.layer_counts(spark, layout, "2023-01-01", "2025-12-01"))
    labels = _rows(read_table(spark, layout.gold_label_store, schemas.LABEL_STORE))
    # Runs with the same parameters give the same mart.
    backfill.run_backfill(spark, source, scratch_dir + "/mart")
    backfill.run_backfill(spark, source, scratch_dir + "/mart", resume=False)
    assert _rows(backfill.layer_counts(spark, layout, "2023-01-01", "2025-12-01")) == counts
    assert _rows(read_table(spark, layout.gold_label_store, schemas.LABEL_STORE)) == labels
    assert all(r[1] == r[2] for r in counts)


def test_merge_result_does_not_depend_on_batches(spark, data_dir, scratch_dir):
    ledger = _ledger(spark, data_dir, "odd")
    direct = _rows(loans.silver_loan_daily_latest(ledger))
    path, label_path = scratch_dir + "/silver", scratch_dir + "/labels"
    cuts = [r[0] for r in ledger.selectExpr("percentile_approx(extract_ts, array(0.3, 0.6, 0.8))").collect()][0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("extract_ts") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("extract_ts") <= F.lit(hi))
        merge.merge_ledger_batch(ledger.where(cond), path, labels_path=label_path)
    assert _rows(merge.read_merged(spark, path)) == direct
    # Replaying a batch is a no-op.
    merge.merge_ledger_batch(ledger.where(F.col("extract_ts") <= F.lit(cuts[0])), path, labels_path=label_path)
    assert _rows(merge.read_merged(spark, path)) == direct
    labels = read_table(spark, label_path, schemas.LABEL_STORE, schemas.LABEL_COLUMNS)
    assert _rows(labels) == _rows(loans.label_store(loans.silver_loan_daily_latest(ledger)))


def test_merge_resumes_after_a_stop_and_keeps_files_of_earlier_batches(spark, data_dir, scratch_dir, monkeypatch):
    ledger = _ledger(spark, data_dir)
    cut = ledger.selectExpr("percentile_approx(extract_ts, 0.5)").first()[0]
    path, labels = scratch_dir + "/silver", scratch_dir + "/labels"
    merge.merge_new_extracts(ledger.where(F.col("extract_ts") <= F.lit(cut)), path, labels_path=labels)

    def files():
        return {f for _, _, names in os.walk(path + "/changes") for f in names if f.endswith(".parquet")}

    before = files()
    with monkeypatch.context() as patch:
        patch.setattr(merge, "write_months", lambda *a, **k: 1 / 0)  # stops between the rows and their labels
        with pytest.raises(ZeroDivisionError):
            merge.merge_new_extracts(ledger, path, labels_path=labels)
    monkeypatch.setattr(merge, "BATCHES_PER_VERSION", 2)
    for _ in range(2):  # the first publishes all rows as one version, the second adds to it
        merge.merge_new_extracts(ledger, path, labels_path=labels)
    latest = loans.silver_loan_daily_latest(ledger)
    assert before < files() and os.path.isdir(path + "/whole/1")
    assert _rows(merge.read_merged(spark, path)) == _rows(latest)
    assert _rows(read_table(spark, labels, schemas.LABEL_STORE, schemas.LABEL_COLUMNS)) == _rows(loans.label_store(latest))


def test_two_label_definitions_live_in_one_mart(spark, data_dir, scratch_dir):
    source, months = str(data_dir / "sf0.001"), ("2024-01-01", "2024-06-01")
    for dpd, mob in ((30, 6), (60, 9)):
        layout = backfill.run_backfill(spark, source, scratch_dir + "/mart", *months, dpd=dpd, mob=mob)
    stored = read_table(spark, layout.gold_label_store, schemas.LABEL_STORE, schemas.LABEL_COLUMNS)
    silver = loans.silver_loan_daily(_ledger(spark, data_dir), *months)
    assert _rows(stored) == _rows(loans.label_store(silver, 30, 6).unionByName(loans.label_store(silver, 60, 9)))
    counts = backfill.layer_counts(spark, layout, *months, dpd=60, mob=9).agg(F.sum("label_rows")).first()[0]
    assert counts == loans.label_store(silver, 60, 9).count() > 0


def _split_ledger(spark, ledger, folder, parts):
    """Write the ledger as ``parts`` files in extract order, one per folder listing step."""
    ordered = ledger.withColumn("_part", F.ntile(parts).over(Window.orderBy("extract_ts")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/part{i:02d}")
        src = f"{folder}/part{i:02d}"
        data = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, data), os.path.join(folder, f"ledger_{i:02d}.parquet"))


def test_streaming_silver_matches_merge_and_survives_restart(spark, data_dir, scratch_dir):
    ledger = _ledger(spark, data_dir)
    incoming = scratch_dir + "/incoming"
    os.makedirs(incoming)
    _split_ledger(spark, ledger, incoming, 4)
    root = scratch_dir + "/stream"
    layout = ledger_stream.run_silver_stream(spark, incoming, root, file_glob="ledger_*.parquet",
                                             max_files_per_trigger=1)
    first = _rows(ledger_stream.silver_from_stream(spark, layout))
    assert first == _rows(loans.silver_loan_daily_latest(ledger))
    # Restarting from the same checkpoint processes nothing again and keeps the table.
    ledger_stream.run_silver_stream(spark, incoming, root, file_glob="ledger_*.parquet", max_files_per_trigger=1)
    assert _rows(ledger_stream.silver_from_stream(spark, layout)) == first
    labels = _rows(ledger_stream.labels_from_stream(spark, layout))
    assert labels == _rows(loans.label_store(loans.silver_loan_daily_latest(ledger)))


def test_streaming_alerts_raise_each_alert_once(spark, data_dir, scratch_dir):
    from loanlake.operators import portfolio
    ledger = _ledger(spark, data_dir)
    incoming = scratch_dir + "/incoming"
    os.makedirs(incoming)
    _split_ledger(spark, ledger, incoming, 3)
    root = scratch_dir + "/alerts"
    layout = ledger_stream.run_alert_stream(spark, incoming, root, file_glob="ledger_*.parquet",
                                            max_files_per_trigger=1)
    ledger_stream.run_alert_stream(spark, incoming, root, file_glob="ledger_*.parquet", max_files_per_trigger=1)
    alerts = ledger_stream.alerts_from_stream(spark, layout)
    assert alerts.count() == alerts.select("loan_id").distinct().count()
    expected = portfolio.first_delinquency(loans.silver_loan_daily_latest(ledger))
    assert sorted(r[0] for r in alerts.select("loan_id").collect()) == \
        sorted(r[0] for r in expected.select("loan_id").collect())


def test_streaming_portfolio_sets_late_rows_aside(spark, data_dir, scratch_dir):
    from loanlake.functions.dates import delay_days
    from loanlake.operators import portfolio
    ledger = _ledger(spark, data_dir)
    incoming = scratch_dir + "/incoming"
    os.makedirs(incoming)
    _split_ledger(spark, ledger, incoming, 2)
    layout = ledger_stream.run_portfolio_stream(spark, incoming, scratch_dir + "/portfolio",
                                                file_glob="ledger_*.parquet", max_files_per_trigger=1)
    on_time = ledger.where(delay_days("snapshot_date", "extract_ts") < 45)
    expected = portfolio.monthly_summary(loans.silver_loan_daily_latest(on_time))
    got = {r[0]: r for r in ledger_stream.totals_from_stream(spark, layout).collect()}
    want = {r[0]: r for r in expected.select(*got[next(iter(got))].__fields__).collect()}
    assert got.keys() == want.keys()
    for month, row in want.items():
        for name, value in row.asDict().items():
            other = got[month][name]
            assert other == value if not isinstance(value, float) else abs(other - value) <= 1e-6 * max(1.0, abs(value))
    late = spark.read.parquet(layout.path("late_rows")).count()
    assert late == ledger.where(delay_days("snapshot_date", "extract_ts") >= 45).count()


def test_quarantine_and_clean_rows_add_up_to_the_input(spark, data_dir):
    from loanlake.operators import ledger as ledger_ops
    source = _ledger(spark, data_dir, "odd")
    valid, quarantined = ledger_ops.split_valid(ledger_ops.validate_ledger(source))
    union = valid.unionByName(quarantined.drop("reasons"))
    assert _rows(union) == _rows(source)
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_csv_source_round_trip_keeps_quoted_text(spark, data_dir, scratch_dir):
    src = tables.Sources(spark, str(data_dir / "odd"))
    # A made-up customer whose name has quotes and a comma, to exercise CSV quoting.
    odd_names = spark.createDataFrame(
        [("CID-0000000A", 'Ann "Nan" Lee, Jr.', "34_", "123-45-6789", "Lawyer", dt.date(2023, 1, 1))],
        schemas.ATTRIBUTES)
    attrs = src.attributes().unionByName(odd_names)
    path = scratch_dir + "/attributes_csv"
    attrs.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = tables.read_attributes(spark, path, fmt="csv")
    assert back.columns == schemas.ATTRIBUTES_COLUMNS

    def norm(df):
        # CSV cannot tell an empty text from a missing one.
        return _rows(df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                if t == "string" else F.col(c) for c, t in df.dtypes]))

    assert norm(back) == norm(attrs)


def test_alerts_follow_restatements_and_late_rows(spark, scratch_dir):
    # Made-up ledger rows for one loan, fed one file per batch with restarts in between.
    def row(month, overdue, ts_day, loan="LN0000000001"):
        return (loan, "CID-0000000A", D(2022, 12, 1), 12, month - 0, 1200.0, 100.0, 0.0, overdue, 900.0,
                D(2023, month, 1), dt.datetime(2023, 7, ts_day))

    incoming, root = scratch_dir + "/incoming", scratch_dir + "/alerts"
    os.makedirs(incoming)
    steps = [
        ([row(4, 200.0, 1), row(5, 200.0, 1), row(4, 200.0, 1, "LN0000000002")], D(2023, 4, 1)),
        ([row(4, 0.0, 2)], D(2023, 5, 1)),        # April restated as paid: the alert moves to May
        ([row(2, 200.0, 3)], D(2023, 2, 1)),      # a late February row that was already bad
        ([row(2, 0.0, 4), row(5, 0.0, 4)], None),  # both bad months restated: the alert is retracted
    ]
    for i, (rows, expected) in enumerate(steps):
        spark.createDataFrame(rows, schemas.LEDGER).coalesce(1).write.parquet(f"{incoming}/step{i}")
        part = [f for f in os.listdir(f"{incoming}/step{i}") if f.endswith(".parquet")][0]
        os.link(f"{incoming}/step{i}/{part}", f"{incoming}/ledger_{i}.parquet")
        layout = ledger_stream.run_alert_stream(spark, incoming, root, file_glob="ledger_*.parquet",
                                                max_files_per_trigger=1)
        alerts = {r["loan_id"]: r["alert_snapshot"] for r in ledger_stream.alerts_from_stream(spark, layout).collect()}
        assert alerts.get("LN0000000001") == expected, i
        assert alerts.get("LN0000000002") == D(2023, 4, 1), i
    log = spark.read.parquet(layout.path("alerts"))
    assert log.where(F.col("loan_id") == "LN0000000002").count() == 1


def test_backfill_with_csv_bronze_gives_the_same_mart(spark, data_dir, scratch_dir):
    source = str(data_dir / "odd")
    parquet = backfill.run_backfill(spark, source, scratch_dir + "/mart_parquet")
    csv = backfill.run_backfill(spark, source, scratch_dir + "/mart_csv", bronze_format="csv")
    assert _rows(backfill.layer_counts(spark, csv, "2023-01-01", "2025-12-01")) == \
        _rows(backfill.layer_counts(spark, parquet, "2023-01-01", "2025-12-01"))
    assert _rows(read_table(spark, csv.gold_label_store, schemas.LABEL_STORE)) == \
        _rows(read_table(spark, parquet.gold_label_store, schemas.LABEL_STORE))
    assert _rows(backfill.read_bronze(spark, csv.bronze_ledger, schemas.LEDGER, "csv")) == \
        _rows(backfill.read_bronze(spark, parquet.bronze_ledger, schemas.LEDGER))
    assert _rows(spark.read.parquet(csv.gold_feature_store)) == _rows(spark.read.parquet(parquet.gold_feature_store))


def test_incremental_bronze_ingest_equals_batch_ingest_and_survives_restart(spark, data_dir, scratch_dir):
    ledger = _ledger(spark, data_dir)
    incoming = scratch_dir + "/incoming"
    os.makedirs(incoming)
    _split_ledger(spark, ledger, incoming, 3)
    root = scratch_dir + "/stream"
    layout = ledger_stream.run_bronze_stream(spark, incoming, root, file_glob="ledger_*.parquet",
                                             max_files_per_trigger=1)
    expected = _rows(loans.select_months(ledger))
    assert _rows(ledger_stream.bronze_from_stream(spark, layout)) == expected
    ledger_stream.run_bronze_stream(spark, incoming, root, file_glob="ledger_*.parquet", max_files_per_trigger=1)
    assert _rows(ledger_stream.bronze_from_stream(spark, layout)) == expected
