"""The command line runs a single job and a backfill against the smallest tables."""

from __future__ import annotations

from loanlake.__main__ import main
from loanlake.plans import jobs


def test_job_command_writes_the_job_result(spark, data_dir, scratch_dir):
    source = str(data_dir / "sf0.001")
    out = scratch_dir + "/originations"
    assert main(["job", "monthly_originations", "--source", source, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.monthly_originations(spark, source).count()


def test_backfill_command_builds_every_layer(spark, data_dir, scratch_dir):
    from loanlake import schemas
    from loanlake.plans import backfill
    from loanlake.sources.storage import read_table
    source = str(data_dir / "sf0.001")
    mart = scratch_dir + "/mart"
    assert main(["backfill", "--source", source, "--mart", mart, "--start", "2023-01-01", "--end", "2025-12-01"]) == 0
    layout = backfill.MartLayout(mart)
    labels = read_table(spark, layout.gold_label_store, schemas.LABEL_STORE, schemas.LABEL_COLUMNS)
    assert labels.count() == jobs.gold_label_store(spark, source).count()
    assert spark.read.parquet(layout.gold_feature_store).count() == jobs.gold_feature_store(spark, source).count()


def test_csv_feeds_give_the_same_mart_and_job_results(spark, data_dir, scratch_dir):
    from loanlake.plans import backfill
    source, raw = str(data_dir / "sf0.001"), scratch_dir + "/raw"
    for table in ("lms_loan_daily", "features_attributes", "features_financials"):
        spark.read.parquet(f"{source}/{table}.parquet").write.option("header", True).option("escape", '"') \
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{raw}/{table}.csv")
    marts = []
    for folder, fmt in ((source, "parquet"), (raw, "csv")):
        mart, out = f"{scratch_dir}/mart_{fmt}", f"{scratch_dir}/rates_{fmt}"
        assert main(["backfill", "--source", folder, "--mart", mart, "--source-format", fmt,
                     "--start", "2023-06-01", "--end", "2023-09-01"]) == 0
        assert main(["job", "roll_rate_matrix", "--source", folder, "--source-format", fmt, "--output", out]) == 0
        layout = backfill.MartLayout(mart)
        marts.append([sorted(map(str, spark.read.parquet(path).collect())) for path in
                      (layout.silver_loan_daily, layout.gold_label_store, layout.gold_feature_store, out)])
    assert marts[0] == marts[1] and all(marts[0])


def test_customer_feeds_are_copied_as_received(spark, data_dir):
    for job, table in ((jobs.bronze_attributes_ingest, "features_attributes"), (jobs.bronze_financials_ingest, "features_financials")):
        feed = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
        copy = job(spark, str(data_dir / "odd")).select(feed.columns)
        assert feed.count() == copy.count() > 0 and feed.exceptAll(copy).isEmpty()
