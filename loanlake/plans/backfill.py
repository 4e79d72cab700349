"""Range backfill: bronze, silver and gold layers for a month range in one run.

One pass over the ledger extract writes bronze for every month of the range;
silver is built from bronze and gold from silver, each reading only the
requested months (partition pruning) and writing them with dynamic partition
overwrite.  Requested months that end up with no rows are emptied, so a rerun
never leaves stale months behind.  Whole tables (customer feeds, silver
customer, feature store) are replaced as a whole.

Each finished step records a small marker next to the tables.  A run that
stops midway and is started again with the same parameters skips the steps
already done and redoes the rest; every step replaces exactly what it owns, so
there is neither loss nor duplication.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.functions.dates import month_bounds, month_spine
from loanlake.functions.delinquency import label_def
from loanlake.operators import customers, loans
from loanlake.sources import tables
from loanlake.sources.storage import read_or_empty, read_text_file, replace_table, write_months, write_text_file
from loanlake.sources.tables import read_typed


@dataclass(frozen=True)
class MartLayout:
    """Table folders of one data mart below ``root``, and the format of its bronze tables."""

    root: str
    bronze_format: str = "parquet"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def bronze_ledger(self) -> str:
        return self.path("bronze", "lms")

    @property
    def bronze_attributes(self) -> str:
        return self.path("bronze", "attributes")

    @property
    def bronze_financials(self) -> str:
        return self.path("bronze", "financials")

    @property
    def silver_loan_daily(self) -> str:
        return self.path("silver", "loan_daily")

    @property
    def silver_customer(self) -> str:
        return self.path("silver", "customer")

    @property
    def gold_label_store(self) -> str:
        return self.path("gold", "label_store")

    @property
    def gold_feature_store(self) -> str:
        return self.path("gold", "feature_store")

    @property
    def progress(self) -> str:
        return self.path("_progress", "steps")


def requested_months(start, end) -> list[dt.date]:
    bounds = month_bounds(start, end)
    if bounds is None:
        return []
    first, last = bounds
    out, m = [], first
    while m <= last:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def ingest_bronze_ledger(ledger: DataFrame, path: str, start, end, fmt: str = "parquet") -> None:
    """Bronze ledger: the extract's rows of the range's first-of-month dates, unchanged.

    Parquet by default; ``fmt="csv"`` writes CSV with a header instead.
    """
    write_months(loans.select_months(ledger, start, end), path, schemas.LEDGER, requested_months(start, end), fmt)


def ingest_bronze_table(feed: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Bronze copy of a whole customer feed, replacing the previous copy."""
    replace_table(feed, path, fmt)


def read_bronze(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """A bronze table in either format, with its declared schema and column order."""
    if fmt == "csv":
        return read_typed(spark, path, schema, "csv").select(*schema.fieldNames())
    return read_or_empty(spark, path, schema)


def read_months(spark: SparkSession, path: str, schema, columns, start, end, fmt: str = "parquet") -> DataFrame:
    """The requested months of a partitioned table (partition pruning on snapshot_date)."""
    bounds = month_bounds(start, end)
    df = read_bronze(spark, path, schema, fmt).select(*columns)
    if bounds is None:
        return df.where(F.lit(False))
    return df.where(F.col("snapshot_date").between(F.lit(bounds[0]), F.lit(bounds[1])))


class _Progress:
    """Markers of finished steps: one small file per step holding the run's parameters."""

    def __init__(self, spark: SparkSession, layout: MartLayout, signature: dict):
        self.spark = spark
        self.layout = layout
        self.signature = json.dumps(signature, sort_keys=True, default=str)

    def _path(self, step: str) -> str:
        return f"{self.layout.progress}/{step}.json"

    def done(self, step: str) -> bool:
        return read_text_file(self.spark, self._path(step)) == self.signature

    def mark(self, step: str) -> None:
        write_text_file(self.spark, self._path(step), self.signature)

    def reset(self, step: str) -> None:
        write_text_file(self.spark, self._path(step), "")


def run_backfill(spark: SparkSession, source_dir: str, root: str, start=loans.DEFAULT_START,
                 end=loans.DEFAULT_END, dpd: int = loans.DEFAULT_DPD, mob: int = loans.DEFAULT_MOB,
                 resume: bool = True, bronze_format: str = "parquet",
                 source_format: str | None = None) -> MartLayout:
    """Build every layer of the mart at ``root`` for the month range ``start``..``end``.

    Bronze is Parquet unless ``bronze_format="csv"``; silver and gold are Parquet.
    The raw tables are read in ``source_format`` (see :class:`tables.Sources`).
    Labels of other definitions already in the mart stay.
    """
    layout = MartLayout(root, bronze_format)
    src = tables.Sources(spark, source_dir, source_format)
    months = requested_months(start, end)
    progress = _Progress(spark, layout, {"source": source_dir, "start": str(start), "end": str(end),
                                         "dpd": dpd, "mob": mob, "bronze_format": bronze_format,
                                         "source_format": src.fmt})
    steps = [
        "bronze_ledger", "bronze_attributes", "bronze_financials",
        "silver_loan_daily", "silver_customer", "gold_label_store", "gold_feature_store",
    ]
    if not resume:
        for step in steps:
            progress.reset(step)

    def step(name, action):
        if resume and progress.done(name):
            return
        action()
        progress.mark(name)

    fmt = bronze_format
    step("bronze_ledger", lambda: ingest_bronze_ledger(src.ledger(), layout.bronze_ledger, start, end, fmt))
    step("bronze_attributes", lambda: ingest_bronze_table(src.attributes(), layout.bronze_attributes, fmt))
    step("bronze_financials", lambda: ingest_bronze_table(src.financials(), layout.bronze_financials, fmt))

    def silver_loans():
        bronze = read_months(spark, layout.bronze_ledger, schemas.LEDGER, schemas.LEDGER_COLUMNS, start, end, fmt)
        write_months(loans.silver_loan_daily(bronze, start, end), layout.silver_loan_daily,
                     schemas.SILVER_LOAN, months, rebalance=False)  # bronze lies by month already

    def silver_customer():
        attrs = read_bronze(spark, layout.bronze_attributes, schemas.ATTRIBUTES, fmt)
        fins = read_bronze(spark, layout.bronze_financials, schemas.FINANCIALS, fmt)
        replace_table(customers.silver_customer(attrs, fins), layout.silver_customer)

    def gold_labels():
        silver = read_months(spark, layout.silver_loan_daily, schemas.SILVER_LOAN,
                             schemas.SILVER_LOAN_COLUMNS, start, end)
        write_months(loans.label_store(silver, dpd, mob), layout.gold_label_store,
                     schemas.LABEL_STORE, months, within={"label_def": label_def(dpd, mob)})

    def gold_features():
        silver = spark.read.parquet(layout.silver_customer)
        replace_table(customers.feature_store(silver), layout.gold_feature_store)

    step("silver_loan_daily", silver_loans)
    step("silver_customer", silver_customer)
    step("gold_label_store", gold_labels)
    step("gold_feature_store", gold_features)
    # Marks serve to resume a stopped run; after a whole one, a rerun builds anew.
    for name in steps:
        progress.reset(name)
    return MartLayout(root, bronze_format)


def layer_counts(spark: SparkSession, layout: MartLayout, start, end,
                 dpd: int = loans.DEFAULT_DPD, mob: int = loans.DEFAULT_MOB) -> DataFrame:
    """Per requested month: bronze, silver and label rows and bad labels, zeros included.

    Labels are those of one definition: ``dpd`` days past due at month on book ``mob``.
    """
    spine = month_spine(spark, start, end)

    def per_month(path, schema, columns, aggs, condition=F.lit(True)):
        return read_months(spark, path, schema, columns, start, end).where(condition) \
            .groupBy("snapshot_date").agg(*aggs)

    bronze = read_months(spark, layout.bronze_ledger, schemas.LEDGER, ["snapshot_date"], start, end,
                         layout.bronze_format).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver = per_month(layout.silver_loan_daily, schemas.SILVER_LOAN, ["snapshot_date"],
                       [F.count(F.lit(1)).alias("silver_rows")])
    gold = per_month(layout.gold_label_store, schemas.LABEL_STORE, ["snapshot_date", "label", "label_def"],
                     [F.count(F.lit(1)).alias("label_rows"), F.count_if(F.col("label") == 1).alias("label_bad")],
                     F.col("label_def") == label_def(dpd, mob))
    out = spine.join(bronze, "snapshot_date", "left").join(silver, "snapshot_date", "left") \
        .join(gold, "snapshot_date", "left")
    zero = F.lit(0).cast("long")
    return out.select("snapshot_date", *[F.coalesce(F.col(c), zero).alias(c)
                                         for c in ["bronze_rows", "silver_rows", "label_rows", "label_bad"]])


def stage_counts(spark: SparkSession, layout: MartLayout, start, end) -> DataFrame:
    """Row counts of every stage: per month for monthly tables, once for whole tables."""
    def monthly(stage, path, schema, fmt="parquet"):
        return read_months(spark, path, schema, ["snapshot_date"], start, end, fmt).groupBy("snapshot_date") \
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "snapshot_date", "rows")

    def whole(stage, df):
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(None).cast("date").alias("snapshot_date"), "rows")

    fmt = layout.bronze_format
    parts = [
        monthly("bronze_ledger", layout.bronze_ledger, schemas.LEDGER, fmt),
        monthly("silver_loan_daily", layout.silver_loan_daily, schemas.SILVER_LOAN),
        monthly("gold_label_store", layout.gold_label_store, schemas.LABEL_STORE),
        whole("bronze_attributes", read_bronze(spark, layout.bronze_attributes, schemas.ATTRIBUTES, fmt)),
        whole("bronze_financials", read_bronze(spark, layout.bronze_financials, schemas.FINANCIALS, fmt)),
        whole("silver_customer", spark.read.parquet(layout.silver_customer)),
        whole("gold_feature_store", spark.read.parquet(layout.gold_feature_store)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals(spark: SparkSession, layout: MartLayout, start, end,
                   dpd: int = loans.DEFAULT_DPD, mob: int = loans.DEFAULT_MOB) -> DataFrame:
    """Per requested month: rows, borrowers and money in the built tables, to compare with the sender's totals."""
    total = lambda column: F.sum(F.col(column).cast("double"))
    count = F.count(F.lit(1))
    ledger = read_months(spark, layout.silver_loan_daily, schemas.SILVER_LOAN, ["snapshot_date", "Customer_ID", "balance"], start, end) \
        .groupBy("snapshot_date").agg(count.alias("ledger_rows"), F.count_distinct("Customer_ID").alias("borrowers"), total("balance").alias("total_balance"))
    labels = read_months(spark, layout.gold_label_store, schemas.LABEL_STORE, ["snapshot_date", "label", "label_def"], start, end) \
        .where(F.col("label_def") == label_def(dpd, mob)).groupBy("snapshot_date") \
        .agg(count.alias("label_rows"), F.count_if(F.col("label") == 1).alias("label_bad"))
    customer = spark.read.parquet(layout.silver_customer).groupBy("snapshot_date").agg(
        count.alias("customer_rows"), total("Outstanding_Debt").alias("total_debt"))
    out = month_spine(spark, start, end)
    for part in (ledger, labels, customer):
        out = out.join(part, "snapshot_date", "left")
    return out.na.fill(0)
