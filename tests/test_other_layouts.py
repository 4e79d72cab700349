"""The same jobs on a ledger stored as several files, on a clean ledger, and on
clusters whose links run against the order of their ids."""

from __future__ import annotations

import pytest

from loanlake import schemas
from loanlake.operators.graph import connected_components
from loanlake.plans import backfill, jobs


@pytest.fixture(scope="module")
def several_files(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("several"))
    spark.read.parquet(f"{data_dir}/sf0.001/lms_loan_daily.parquet").repartition(3) \
        .write.parquet(f"{folder}/lms_loan_daily.parquet")
    return folder


@pytest.mark.parametrize("job", ["streaming_bronze_ledger_ingest", "streaming_silver_loan_daily", "streaming_label_store",
                                 "streaming_delinquency_alerts"])
def test_streams_read_every_file_of_the_ledger(spark, data_dir, several_files, job):
    rows = [sorted(map(str, getattr(jobs, job)(spark, source).collect())) for source in (f"{data_dir}/sf0.001", several_files)]
    assert rows[0] and rows[0] == rows[1]


def test_clean_or_empty_ledgers_give_typed_empty_tables(spark, data_dir, tmp_path):
    bad = jobs.ledger_validation_quarantine(spark, f"{data_dir}/sf0.001").select("loan_id").distinct()
    ledger = spark.read.parquet(f"{data_dir}/sf0.001/lms_loan_daily.parquet")
    ledger.join(bad, "loan_id", "left_anti").select(ledger.columns).write.parquet(f"{tmp_path}/clean/lms_loan_daily.parquet")
    found = jobs.ledger_validation_quarantine(spark, f"{tmp_path}/clean")
    assert found.isEmpty() and found.columns == [*schemas.LEDGER_COLUMNS, "reasons"]
    ledger.where("snapshot_date < '2000-01-01'").write.parquet(f"{tmp_path}/none/lms_loan_daily.parquet")
    for job in (jobs.silver_loan_daily_merge, jobs.streaming_silver_loan_daily, jobs.streaming_label_store):
        assert job(spark, f"{tmp_path}/none").isEmpty()


def test_components_of_chains_that_fall_towards_a_local_minimum(spark):
    # One chain of 300 links whose ids fall from both ends, a pair, a loop and a repeated link.
    nodes = [*range(1000, 850, -1), *range(700, 851), 5]
    links = [*zip(nodes, nodes[1:]), (2000, 2001), (2001, 2000), (3000, 3000), (None, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 5 for n in nodes if n != 5}, 2001: 2000}


def test_backfill_rerun_takes_in_a_grown_ledger(spark, data_dir, tmp_path):
    for table in ("features_attributes", "features_financials"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/raw/{table}.parquet")
    ledger = spark.read.parquet(f"{data_dir}/sf0.001/lms_loan_daily.parquet")
    rows = []
    for part in (ledger.where("pmod(hash(loan_id), 3) = 0"), ledger):
        part.write.mode("overwrite").parquet(f"{tmp_path}/raw/lms_loan_daily.parquet")
        layout = backfill.run_backfill(spark, f"{tmp_path}/raw", f"{tmp_path}/mart", "2023-01-01", "2023-06-01")
        rows.append(spark.read.parquet(layout.silver_loan_daily).count())
    assert 0 < rows[0] < rows[1]
