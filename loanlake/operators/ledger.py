"""Ledger hygiene: latest versions, restatements, validation and audits of the
raw extract.

The extract is dirty by nature: exact repeats, restated rows sent again with a
later ``extract_ts``, rows that arrive months late, mid-month or missing dates
and malformed ids.  These operators find, explain and resolve such rows.
Per-loan work is keyed by ``loan_id``, which spreads evenly even when one
borrower holds a large share of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.functions.cleaning import CUSTOMER_ID_PATTERN, normalise_id
from loanlake.functions.dates import delay_days, is_first_of_month, month_spine, months_between_starts


def latest_versions(ledger: DataFrame) -> DataFrame:
    """One row per (loan_id, snapshot_date): the one with the greatest ``extract_ts``.

    Rows with NULL ``snapshot_date`` are left out.  Rows equal in key and
    ``extract_ts`` are copies, so ties do not matter.  Spark plans the
    ``row_number() = 1`` filter as a group limit that also runs before the
    shuffle, so even a key sent a great many times leaves each map task as one
    row.
    """
    rows = ledger.where(F.col("snapshot_date").isNotNull())
    w = Window.partitionBy("loan_id", "snapshot_date").orderBy(F.col("extract_ts").desc())
    return (
        rows.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .select("loan_id", "snapshot_date",
                *[c for c in schemas.LEDGER_COLUMNS if c not in ("loan_id", "snapshot_date")])
    )


def restatements(ledger: DataFrame) -> DataFrame:
    """Loan snapshots sent more than once with different values.

    ``versions`` counts distinct rows; rows with the same key and ``extract_ts``
    are copies, so distinct rows are distinct extract times.  First and last
    amounts come from the rows with the smallest and greatest ``extract_ts``.
    """
    grouped = ledger.where(F.col("snapshot_date").isNotNull()).groupBy("loan_id", "snapshot_date").agg(
        F.count_distinct("extract_ts").alias("versions"),
        F.min("extract_ts").alias("first_extract_ts"),
        F.max("extract_ts").alias("last_extract_ts"),
        F.min_by("paid_amt", "extract_ts").alias("first_paid_amt"),
        F.max_by("paid_amt", "extract_ts").alias("last_paid_amt"),
        F.min_by("overdue_amt", "extract_ts").alias("first_overdue_amt"),
        F.max_by("overdue_amt", "extract_ts").alias("last_overdue_amt"),
    )
    return grouped.where(F.col("versions") >= 2).select(
        "loan_id", "snapshot_date", "versions", "first_extract_ts", "last_extract_ts",
        "first_paid_amt", "last_paid_amt", "first_overdue_amt", "last_overdue_amt",
    )


# Record rules of the ledger extract, in the order their codes are reported.
REASON_CODES = [
    "null_snapshot_date", "not_first_of_month", "bad_customer_id",
    "null_loan_terms", "null_amount", "exact_repeat",
]


def validate_ledger(ledger: DataFrame) -> DataFrame:
    """Every ledger row with ``reasons``: the record rules it breaks, in rule order.

    Exact repeats are found by grouping identical rows once (with partial
    aggregation) and expanding each group back to its copies; every copy but the
    first is flagged.  Valid rows have an empty ``reasons`` array.
    """
    counted = ledger.groupBy(*schemas.LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(
        *schemas.LEDGER_COLUMNS,
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    snap = F.col("snapshot_date")
    checks = [
        snap.isNull(),
        snap.isNotNull() & (F.dayofmonth(snap) != 1),
        F.col("Customer_ID").isNull() | ~F.col("Customer_ID").rlike(CUSTOMER_ID_PATTERN),
        F.col("loan_start_date").isNull() | F.col("tenure").isNull(),
        F.col("due_amt").isNull() | F.col("paid_amt").isNull()
        | F.col("overdue_amt").isNull() | F.col("balance").isNull(),
        F.col("_copy") > 1,
    ]
    reasons = F.filter(
        F.array(*[F.when(check, F.lit(code)) for code, check in zip(REASON_CODES, checks)]),
        lambda r: r.isNotNull(),
    )
    return copies.select(*schemas.LEDGER_COLUMNS, reasons.alias("reasons"))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without reasons, quarantined rows with their reasons)."""
    valid = validated.where(F.size("reasons") == 0).select(*schemas.LEDGER_COLUMNS)
    quarantined = validated.where(F.size("reasons") > 0)
    return valid, quarantined


def late_arrivals(ledger: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per snapshot date: rows, rows extracted ``grace_days`` or more after it, worst delay."""
    delay = delay_days("snapshot_date", "extract_ts")
    return (
        ledger.where(F.col("snapshot_date").isNotNull())
        .select("snapshot_date", delay.alias("delay"))
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("delay") >= grace_days).alias("late_rows"),
             F.max("delay").cast("int").alias("max_delay_days"))
    )


def snapshot_gaps(ledger: DataFrame) -> DataFrame:
    """Months missing strictly inside each loan's run of first-of-month snapshots.

    Each loan's distinct months (a partial aggregation, so repeated rows
    collapse before the shuffle) are ordered; a step of more than one month
    between neighbours emits the months in between.  No per-loan collection.
    """
    months = (
        ledger.where(is_first_of_month("snapshot_date"))
        .select("loan_id", "snapshot_date")
        .distinct()
    )
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    steps = months.withColumn("_next", F.lead("snapshot_date").over(w)).where(
        F.col("_next") > F.add_months(F.col("snapshot_date"), 1)
    )
    return steps.select(
        "loan_id",
        F.explode(F.sequence(F.add_months(F.col("snapshot_date"), 1),
                             F.add_months(F.col("_next"), -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("missing_snapshot_date"),
    )


def mob_date_mismatch(latest: DataFrame) -> DataFrame:
    """Rows whose instalment number differs from calendar months since the loan's start."""
    since = months_between_starts("snapshot_date", "loan_start_date")
    return (
        latest.where(F.col("loan_start_date").isNotNull())
        .select("loan_id", "snapshot_date", "loan_start_date", "installment_num",
                since.alias("months_since_start"))
        .where(F.col("installment_num") != F.col("months_since_start"))
    )


def balance_consistency(latest: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Snapshots whose balance or overdue amount disagrees with the payment history.

    Input: latest versions.  Only first-of-month rows are used, and loans with a
    NULL principal, due or paid amount in any of them are left out.  Expected
    values are running sums over the loan's months, rounded to cents.
    """
    rows = latest.where(is_first_of_month("snapshot_date"))
    by_loan = Window.partitionBy("loan_id")
    running = by_loan.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_null = (F.col("loan_amt").isNull() | F.col("due_amt").isNull()
                | F.col("paid_amt").isNull()).cast("int")
    with_sums = rows.select(
        "loan_id", "snapshot_date", "loan_amt", "balance", "overdue_amt",
        F.max(has_null).over(by_loan).alias("_has_null"),
        F.sum("due_amt").over(running).alias("_cum_due"),
        F.sum("paid_amt").over(running).alias("_cum_paid"),
    ).where(F.col("_has_null") == 0)
    expected = with_sums.select(
        "loan_id", "snapshot_date", "balance",
        F.round(F.greatest(F.col("loan_amt") - F.col("_cum_paid"), F.lit(0.0)), 2).alias("expected_balance"),
        "overdue_amt",
        F.round(F.col("_cum_due") - F.col("_cum_paid"), 2).alias("expected_overdue"),
    )
    off = (
        (F.col("balance").isNotNull() & (F.abs(F.col("balance") - F.col("expected_balance")) > tolerance))
        | (F.col("overdue_amt").isNotNull()
           & (F.abs(F.col("overdue_amt") - F.col("expected_overdue")) > tolerance))
    )
    return expected.where(off)


def missing_months(ledger: DataFrame, start, end) -> DataFrame:
    """Months of the range with no ledger row dated exactly on their first day."""
    spine = month_spine(ledger.sparkSession, start, end)
    present = ledger.select("snapshot_date").where(is_first_of_month("snapshot_date")).distinct()
    return spine.join(present, "snapshot_date", "left_anti")


def customer_id_mismatch(ledger: DataFrame, attributes: DataFrame) -> DataFrame:
    """Ledger customer ids absent from the attributes feed, and whether they would
    match after trimming and upper-casing.

    The ledger is first reduced to one row per id (partial aggregation absorbs a
    borrower holding a large share of rows), so the joins see one row per id.
    """
    ids = (ledger.where(F.col("Customer_ID").isNotNull())
           .groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("ledger_rows")))
    known = attributes.select("Customer_ID").where(F.col("Customer_ID").isNotNull()).distinct()
    unknown = ids.join(known, "Customer_ID", "left_anti")
    known_norm = known.select(normalise_id("Customer_ID").alias("_norm")).distinct() \
        .withColumn("_hit", F.lit(True))
    return (
        unknown.withColumn("_norm", normalise_id("Customer_ID"))
        .join(known_norm, "_norm", "left")
        .select("Customer_ID", "ledger_rows",
                F.coalesce(F.col("_hit"), F.lit(False)).alias("match_after_normalising"))
    )
