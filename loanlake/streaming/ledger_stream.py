"""The ledger extract read as a stream, kept applied to silver and gold tables.

Every job is a ``readStream`` of the extract files with a ``foreachBatch``
sink and a durable checkpoint: a restarted query resumes after the last
committed micro-batch.  Each batch is an upsert (latest extract per loan and
month wins), so late and restated rows correct earlier months, exact repeats
change nothing, and a batch replayed after a failure is a no-op.  Append-only
outputs (late rows, alerts) are written per batch id, replacing that batch's
own partition, so a replay never appends twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake import schemas
from loanlake.functions.dates import delay_days
from loanlake.operators import loans, portfolio
from loanlake.plans.merge import merge_ledger_batch, read_merged
from loanlake.sources.storage import read_or_empty, write_partitioned

# Rows extracted this many days or more after their month are too late for the totals.
LATENESS_ALLOWANCE_DAYS = 45


def read_ledger_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger extract files in ``folder`` whose names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(schemas.LEDGER).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@dataclass(frozen=True)
class StreamLayout:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def run_silver_stream(spark: SparkSession, ledger_folder: str, root: str, file_glob: str = "*",
                      max_files_per_trigger: int | None = None, with_labels: bool = True) -> StreamLayout:
    """Keep ``silver/loan_daily`` (and the gold label store) current from the ledger stream."""
    layout = StreamLayout(root)
    silver, labels = layout.path("silver/loan_daily"), layout.path("gold/label_store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_ledger_batch(batch, silver, labels_path=labels if with_labels else None, batch_id=batch_id)

    _run(read_ledger_stream(spark, ledger_folder, file_glob, max_files_per_trigger), handle,
         layout.path("_checkpoints/silver"))
    return layout


BRONZE_STREAM = T.StructType(schemas.LEDGER.fields + [T.StructField("batch_id", T.LongType())])


def run_bronze_stream(spark: SparkSession, ledger_folder: str, root: str, file_glob: str = "*",
                      start=loans.DEFAULT_START, end=loans.DEFAULT_END,
                      max_files_per_trigger: int | None = None) -> StreamLayout:
    """Incremental bronze ingest: new extract files appended to the bronze ledger as they land.

    Rows of the range's first-of-month dates are kept unchanged.  Each batch
    is written below (snapshot month, batch id) partitions with dynamic
    overwrite, so a batch replayed after a failure replaces its own files and
    never appends twice; the checkpoint remembers which files were ingested.
    """
    layout = StreamLayout(root)
    bronze = layout.path("bronze/lms")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = loans.select_months(batch, start, end).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitioned(rows, bronze, ["snapshot_date", "batch_id"])

    _run(read_ledger_stream(spark, ledger_folder, file_glob, max_files_per_trigger), handle,
         layout.path("_checkpoints/bronze"))
    return layout


def bronze_from_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The incrementally ingested bronze ledger, in extract column order."""
    return read_or_empty(spark, layout.path("bronze/lms"), BRONZE_STREAM, schemas.LEDGER_COLUMNS)


def run_portfolio_stream(spark: SparkSession, ledger_folder: str, root: str, file_glob: str = "*",
                         max_files_per_trigger: int | None = None,
                         allowance_days: int = LATENESS_ALLOWANCE_DAYS) -> StreamLayout:
    """Monthly portfolio totals from on-time rows; rows later than the allowance go aside."""
    layout = StreamLayout(root)
    on_time, late, totals = (layout.path("silver/on_time_loan_daily"), layout.path("late_rows"),
                             layout.path("gold/portfolio_monthly"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        delay = delay_days("snapshot_date", "extract_ts")
        late_rows = batch.where(delay >= allowance_days).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(late_rows, late, ["batch_id"])
        months = merge_ledger_batch(batch.where(delay.isNull() | (delay < allowance_days)), on_time, batch_id=batch_id)
        if not months:
            return
        write_partitioned(portfolio.monthly_summary(read_merged(spark, on_time, months)), totals, ["snapshot_date"])

    _run(read_ledger_stream(spark, ledger_folder, file_glob, max_files_per_trigger), handle,
         layout.path("_checkpoints/portfolio"))
    return layout


ALERTS = T.StructType([
    T.StructField("loan_id", T.StringType()), T.StructField("alert_snapshot", T.DateType()),
    T.StructField("Customer_ID", T.StringType()), T.StructField("dpd", T.IntegerType()),
    T.StructField("overdue_amt", T.FloatType()), T.StructField("retracted", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])
ALERT_COLUMNS = ["loan_id", "alert_snapshot", "Customer_ID", "dpd", "overdue_amt"]
TOTALS = T.StructType([
    T.StructField("loans", T.LongType()), T.StructField("total_balance", T.DoubleType()),
    T.StructField("total_due", T.DoubleType()), T.StructField("total_paid", T.DoubleType()),
    T.StructField("total_overdue", T.DoubleType()), T.StructField("delinquent_loans", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])


def current_alerts(spark: SparkSession, alerts_path: str, before_batch: int | None = None) -> DataFrame:
    """The alert standing for each loan: its most recent alert record, unless retracted.

    With ``before_batch``, only records of earlier batches count, so a batch
    that is replayed after a failure sees the same state as its first attempt.
    """
    log = read_or_empty(spark, alerts_path, ALERTS)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    w = Window.partitionBy("loan_id").orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.where(~F.col("retracted")).select(*ALERT_COLUMNS)


def _first_bad_rows(rows: DataFrame, threshold: int) -> DataFrame:
    """Per loan, its earliest row at or over the threshold, as an alert row."""
    first = Window.partitionBy("loan_id").orderBy("snapshot_date")
    return (rows.where(F.col("dpd") >= threshold)
            .withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
            .select("loan_id", F.col("snapshot_date").alias("alert_snapshot"), "Customer_ID", "dpd", "overdue_amt"))


def run_alert_stream(spark: SparkSession, ledger_folder: str, root: str, file_glob: str = "*",
                     threshold: int = loans.DEFAULT_DPD,
                     max_files_per_trigger: int | None = None) -> StreamLayout:
    """One alert per loan when it first reaches the threshold, appended per batch.

    A batch can only change the months it touches.  For each loan it touched,
    the new first bad month is therefore the earliest of: its bad rows in the
    touched months (read with partition pruning) and its standing alert when
    that alert's month was not touched.  Only loans whose alert row was
    restated to no longer be bad need their whole history read.  An alert
    record is appended when a loan's first bad row differs from its standing
    alert, and a retraction when it has no bad row left.
    """
    layout = StreamLayout(root)
    silver, alerts = layout.path("silver/loan_daily"), layout.path("alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = merge_ledger_batch(batch, silver, batch_id=batch_id)
        if not months:
            return
        touched = batch.select("loan_id").distinct()
        recent = read_merged(spark, silver, months).join(touched, "loan_id", "left_semi")
        standing = current_alerts(spark, alerts, before_batch=batch_id).join(touched, "loan_id", "left_semi")
        alert_month_touched = F.col("alert_snapshot").isin(months)
        still_bad = recent.where(F.col("dpd") >= threshold).select(
            "loan_id", F.col("snapshot_date").alias("alert_snapshot"))
        lost = standing.where(alert_month_touched).join(still_bad, ["loan_id", "alert_snapshot"], "left_anti") \
            .select("loan_id")
        history = read_merged(spark, silver).join(lost, "loan_id", "left_semi")
        candidates = (_first_bad_rows(recent, threshold)
                      .unionByName(standing.where(~alert_month_touched))
                      .unionByName(_first_bad_rows(history, threshold)))
        now = candidates.withColumn("_r", F.row_number().over(
            Window.partitionBy("loan_id").orderBy("alert_snapshot"))).where(F.col("_r") == 1).drop("_r")
        cols = ["alert_snapshot", "Customer_ID", "dpd", "overdue_amt"]
        joined = now.alias("n").join(standing.alias("s"), "loan_id", "full_outer")
        differs = F.lit(False)
        for c in cols:
            differs = differs | ~F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}"))
        raised = joined.where(F.col("n.alert_snapshot").isNotNull() & differs).select(
            "loan_id", *[F.col(f"n.{c}").alias(c) for c in cols], F.lit(False).alias("retracted"))
        retracted = joined.where(F.col("n.alert_snapshot").isNull() & F.col("s.alert_snapshot").isNotNull()) \
            .select("loan_id", *[F.col(f"s.{c}").alias(c) for c in cols], F.lit(True).alias("retracted"))
        out = raised.unionByName(retracted).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitioned(out, alerts, ["batch_id"])

    _run(read_ledger_stream(spark, ledger_folder, file_glob, max_files_per_trigger), handle,
         layout.path("_checkpoints/alerts"))
    return layout


def labels_from_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_or_empty(spark, layout.path("gold/label_store"), schemas.LABEL_STORE, schemas.LABEL_COLUMNS)


def silver_from_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_merged(spark, layout.path("silver/loan_daily"))


def totals_from_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_or_empty(spark, layout.path("gold/portfolio_monthly"), TOTALS,
                      ["snapshot_date", "loans", "total_balance", "total_due", "total_paid",
                       "total_overdue", "delinquent_loans"])


def alerts_from_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return current_alerts(spark, layout.path("alerts"))
