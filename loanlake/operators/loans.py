"""Silver loan_daily and the gold label store.

Silver types the ledger (amounts as 32-bit floats) and adds months on book,
missed instalments, the first missed date and days past due; the label store
judges every loan at one month on book against a days-past-due threshold.
All of it is a shuffle-free projection over the ledger scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.functions import delinquency as D
from loanlake.functions.dates import in_month_range
from loanlake.operators.joins import join_small
from loanlake.operators.ledger import latest_versions

# Backfill range and label definition used when none is given.
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2025-12-01"
DEFAULT_DPD = 30
DEFAULT_MOB = 6
# Loans started before this date have had time to complete.
COMPLETED_COHORT_CUTOFF = dt.date(2024, 1, 1)
FINAL_INSTALMENT = 10


def select_months(ledger: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ledger rows dated exactly on one of the range's first-of-month dates."""
    return ledger.where(in_month_range("snapshot_date", start, end))


def type_ledger(ledger: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Enforce the silver types: amounts become 32-bit floats.  Columns in ``keep`` stay as they are."""
    return ledger.select(*keep, *[
        F.col(c).cast(t).alias(c) for c, t in schemas.SILVER_LOAN_TYPES.items()
    ])


def derive_delinquency(typed: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``.

    Order: missed instalments on the raw floats, then NULL numbers become 0,
    then the first missed date and days past due.
    """
    with_missed = typed.withColumns({
        "mob": F.col("installment_num"),
        "installments_missed": D.installments_missed("overdue_amt", "due_amt"),
    })
    filled = with_missed.na.fill(0, subset=[
        "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt",
        "overdue_amt", "balance", "mob", "installments_missed",
    ])
    with_date = filled.withColumn("first_missed_date", D.first_missed_date())
    return with_date.withColumn("dpd", D.days_past_due())


def silver_loan_daily(ledger: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Silver loan_daily for a month range: every ledger row of those dates, repeats kept."""
    return derive_delinquency(type_ledger(select_months(ledger, start, end))).select(
        *schemas.SILVER_LOAN_COLUMNS
    )


def silver_loan_daily_latest(ledger: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Silver loan_daily with one row per loan and month: the latest extract wins.

    This is the state a merge of all extracts reaches; late and restated rows
    replace what was sent before for their loan and month.
    """
    latest = latest_versions(select_months(ledger, start, end))
    return derive_delinquency(type_ledger(latest)).select(*schemas.SILVER_LOAN_KEYED_COLUMNS)


def label_store(silver: DataFrame, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """One label per silver row at month on book ``mob``: 1 when dpd reaches ``dpd``."""
    return silver.where(F.col("mob") == mob).select(
        "loan_id", "Customer_ID",
        D.at_or_over("dpd", dpd).alias("label"),
        F.lit(D.label_def(dpd, mob)).alias("label_def"),
        "snapshot_date",
    )


def label_store_multi(silver: DataFrame, definitions: DataFrame) -> DataFrame:
    """Labels for every definition, each judged at its own month on book and threshold.

    Definitions are a handful of rows; they are broadcast after a size check, so
    the ledger is never shuffled on the few distinct ``mob`` values.
    """
    defs = definitions.select(
        F.col("label_def"), F.col("dpd").alias("def_dpd"), F.col("mob").alias("def_mob")
    )
    joined = join_small(silver.select("loan_id", "Customer_ID", "snapshot_date", "mob", "dpd"),
                        defs, F.col("mob") == F.col("def_mob"))
    return joined.select(
        "loan_id", "Customer_ID",
        D.at_or_over("dpd", F.col("def_dpd")).alias("label"),
        "label_def", "snapshot_date",
    )


def bad_rate_curve(silver: DataFrame, threshold: int = DEFAULT_DPD,
                   cutoff=COMPLETED_COHORT_CUTOFF) -> DataFrame:
    """Share of rows at or over ``threshold`` days past due at each month on book.

    Only loans started strictly before ``cutoff``; every row weighs the same.
    Ordered by month on book, ready to plot (one row per mob).
    """
    return (
        silver.where(F.col("loan_start_date") < F.lit(cutoff))
        .groupBy("mob")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.avg(D.at_or_over("dpd", threshold)).alias("bad_rate"))
        .orderBy("mob")
    )


def final_instalment_outcomes(silver: DataFrame, threshold: int = DEFAULT_DPD,
                              cutoff=COMPLETED_COHORT_CUTOFF,
                              instalment: int = FINAL_INSTALMENT) -> DataFrame:
    """Rows at the final instalment of completed loans, with their past-due flag."""
    return silver.where(
        (F.col("loan_start_date") < F.lit(cutoff)) & (F.col("installment_num") == instalment)
    ).select("loan_id", "Customer_ID", "loan_start_date", "snapshot_date", "dpd",
             D.at_or_over("dpd", threshold).alias("dpd_flag"))


def label_rates(labels: DataFrame, keys: Sequence[str] = ("label_def", "snapshot_date")) -> DataFrame:
    """Rows, bad rows and bad rate of a label store per ``keys``."""
    return labels.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum(F.col("label")).cast("long").alias("bad"),
    ).withColumn("bad_rate", F.col("bad") / F.col("labels"))


def label_store_summary(labels: DataFrame) -> DataFrame:
    """Label rows and distinct customers; a NULL customer counts as one value."""
    return labels.agg(
        F.count(F.lit(1)).alias("label_rows"),
        (F.count_distinct("Customer_ID")
         + F.coalesce(F.max(F.col("Customer_ID").isNull().cast("long")), F.lit(0).cast("long"))
         ).alias("distinct_customers"),
    )


def restatement_impact(ledger: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                       dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """Per label month: labels as first sent and as latest, and how many changed.

    One aggregation keeps the first and the latest extract of each loan and
    month, and each is judged on its own; a label that appears, disappears or
    flips counts as changed.
    """
    key = ["loan_id", "snapshot_date"]
    row = F.struct(*[c for c in schemas.LEDGER_COLUMNS if c not in key])
    sent = F.coalesce("extract_ts", F.lit("0001-01-01").cast("timestamp"))
    ends = select_months(ledger, start, end).groupBy(*key).agg(
        F.min_by(row, sent).alias("first"), F.max_by(row, sent).alias("latest"))
    versions = ends.select(*key, F.explode(F.create_map(F.lit("first"), "first", F.lit("latest"), "latest"))
                           .alias("version", "row")).select(*key, "version", "row.*")
    judged = derive_delinquency(type_ledger(versions, keep=["version"])).where(F.col("mob") == mob)
    label = D.at_or_over("dpd", dpd)
    both = judged.groupBy(*key).agg(*[F.max(F.when(F.col("version") == v, label)).alias(f"_{v}")
                                      for v in ("first", "latest")])
    return both.groupBy("snapshot_date").agg(
        F.count("_first").alias("labels_first_sent"),
        F.count("_latest").alias("labels_latest"),
        F.count_if(~F.col("_first").eqNullSafe(F.col("_latest"))).alias("changed"),
        F.count_if(F.col("_first") == 1).alias("bad_first_sent"),
        F.count_if(F.col("_latest") == 1).alias("bad_latest"),
    )


def loan_history(ledger: DataFrame, start=DEFAULT_START, end=DEFAULT_END, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """Every version of each loan month, with the time span in which it was the current one.

    ``known_from`` is the version's extract time and ``known_to`` that of the next one,
    NULL for the latest.  ``label`` judges rows at month on book ``mob``.
    """
    key = ["loan_id", "snapshot_date", "extract_ts"]
    versions = derive_delinquency(type_ledger(select_months(ledger, start, end).dropDuplicates(key)))
    next_one = F.lead("extract_ts").over(Window.partitionBy("loan_id", "snapshot_date").orderBy("extract_ts"))
    columns = [c for c in schemas.SILVER_LOAN_COLUMNS if c not in key]
    return versions.select("loan_id", "snapshot_date", F.col("extract_ts").alias("known_from"), next_one.alias("known_to"), *columns,
                           F.when(F.col("mob") == mob, D.at_or_over("dpd", dpd)).alias("label"))


def as_known(history: DataFrame, when: dt.datetime) -> DataFrame:
    """Silver loan_daily as it stood at ``when``: the versions of ``history`` current at that time."""
    now = F.lit(when)
    return history.where((F.col("known_from") <= now) & (F.col("known_to").isNull() | (F.col("known_to") > now))).drop("known_from", "known_to", "label")
