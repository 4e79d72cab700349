"""Portfolio analytics over silver loan_daily (one row per loan and month).

Monthly totals, days-past-due buckets, roll rates between buckets, vintage and
cure curves, first delinquency, survival, exposure per borrower and a bucket
forecast.  Per-loan steps are keyed by ``loan_id``; per-borrower steps reduce to
one row per loan or use partial aggregation, so one borrower holding a large
share of loans never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions import delinquency as D
from loanlake.functions.cleaning import normalise_id
from loanlake.session import cut_lineage

DEFAULT_THRESHOLD = 30


def _is_bad(threshold: int) -> F.Column:
    return F.col("dpd") >= threshold


def _double_sum(col: str) -> F.Column:
    return F.sum(F.col(col).cast("double"))


def monthly_summary(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per snapshot month: loans, balance, due, paid, money overdue and delinquent loans."""
    return silver.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        _double_sum("balance").alias("total_balance"),
        _double_sum("due_amt").alias("total_due"),
        _double_sum("paid_amt").alias("total_paid"),
        F.coalesce(F.sum(F.when(F.col("overdue_amt") > 0, F.col("overdue_amt").cast("double"))),
                   F.lit(0.0)).alias("total_overdue"),
        F.count_if(_is_bad(threshold)).alias("delinquent_loans"),
    )


def bucket_distribution(silver: DataFrame) -> DataFrame:
    """Loans, balance and share of loans per days-past-due bucket and month."""
    counts = silver.groupBy("snapshot_date", D.dpd_bucket("dpd").alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), _double_sum("balance").alias("balance")
    )
    month = Window.partitionBy("snapshot_date")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(month))


def _with_earlier_bucket(silver: DataFrame) -> DataFrame:
    """Each row's bucket, and the loan's bucket in the month before (NULL without such a row)."""
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    rows = silver.select("loan_id", "snapshot_date", D.dpd_bucket("dpd").alias("to_bucket"))
    month_before = F.lag("snapshot_date").over(w) == F.add_months(F.col("snapshot_date"), -1)
    return rows.select("snapshot_date", F.when(month_before, F.lag("to_bucket").over(w)).alias("from_bucket"), "to_bucket")


def bucket_transitions(silver: DataFrame) -> DataFrame:
    """Each pair of a loan's rows in consecutive months, as (from_bucket, to_bucket)."""
    return _with_earlier_bucket(silver).where(F.col("from_bucket").isNotNull()).select("from_bucket", "to_bucket")


def roll_rates(silver: DataFrame) -> DataFrame:
    """Transitions between buckets over all months, with each one's share of its from-bucket."""
    counts = bucket_transitions(silver).groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    leaving = Window.partitionBy("from_bucket")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


def vintage_curves(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Bad rate and balance at risk by origination month and month on book."""
    bad = _is_bad(threshold)
    return (
        silver.where(F.col("loan_start_date").isNotNull())
        .groupBy("loan_start_date", "mob")
        .agg(F.count(F.lit(1)).alias("loans"),
             F.count_if(bad).alias("bad_loans"),
             F.coalesce(F.sum(F.when(bad, F.col("balance").cast("double"))), F.lit(0.0)).alias("balance_at_risk"))
        .select("loan_start_date", "mob", "loans", "bad_loans",
                (F.col("bad_loans") / F.col("loans")).alias("bad_rate"), "balance_at_risk")
    )


def cure_rates(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Share of loans past the threshold at a month on book that are current the next.

    Loans are reduced to one row per (loan, mob) with partial aggregation; the
    next month on book is then the loan's next row, if it is there.
    """
    per_mob = silver.groupBy("loan_id", "mob").agg(
        F.max(_is_bad(threshold).cast("int")).alias("_bad"),
        F.max((F.col("dpd") == 0).cast("int")).alias("_current"),
    )
    following = Window.partitionBy("loan_id").orderBy("mob")
    seen = F.lead("mob").over(following) == F.col("mob") + 1
    with_next = per_mob.select("mob", "_bad", seen.alias("_seen"), F.lead("_current").over(following).alias("_cured"))
    out = with_next.where(F.col("_bad") == 1).groupBy("mob").agg(
        F.count(F.lit(1)).alias("delinquent"),
        F.count_if("_seen").alias("observed_next"),
        F.count_if(F.col("_seen") & (F.col("_cured") == 1)).alias("cured"),
    )
    return out.withColumn(
        "cure_rate", F.when(F.col("observed_next") > 0, F.col("cured") / F.col("observed_next"))
    )


def first_delinquency(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per loan that ever reaches the threshold: its first such snapshot, with mob and dpd."""
    return (
        silver.where(_is_bad(threshold))
        .groupBy("loan_id")
        .agg(F.min("snapshot_date").alias("first_bad_snapshot"),
             F.min_by("mob", "snapshot_date").alias("mob"),
             F.min_by("dpd", "snapshot_date").alias("dpd"))
    )


def loan_lifecycle(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One line per loan: span of snapshots, worst dpd, whether it went bad, latest terms."""
    last = "snapshot_date"
    return silver.groupBy("loan_id").agg(
        F.max_by("Customer_ID", last).alias("Customer_ID"),
        F.max_by("loan_start_date", last).alias("loan_start_date"),
        F.max_by("tenure", last).alias("tenure"),
        F.max_by("loan_amt", last).alias("loan_amt"),
        F.min(last).alias("first_snapshot"),
        F.max(last).alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("dpd").alias("max_dpd"),
        F.coalesce(F.max(_is_bad(threshold)), F.lit(False)).alias("ever_bad"),
        F.max_by("balance", last).alias("last_balance"),
    )


def latest_per_loan(silver: DataFrame) -> DataFrame:
    """Each loan's row with the latest snapshot date."""
    w = Window.partitionBy("loan_id").orderBy(F.col("snapshot_date").desc())
    return silver.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def customer_exposure(silver: DataFrame) -> DataFrame:
    """Per borrower (id trimmed and upper-cased): loans, open loans, balance, worst dpd,
    each loan taken at its latest snapshot."""
    loans = latest_per_loan(silver).select(
        normalise_id("Customer_ID").alias("customer"), "balance", "dpd"
    ).where(F.col("customer").isNotNull())
    return loans.groupBy("customer").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("balance") > 0).alias("open_loans"),
        _double_sum("balance").alias("total_balance"),
        F.max("dpd").alias("max_dpd"),
    )


def originations(latest_all: DataFrame) -> DataFrame:
    """New loans per start month, from each loan's row at its latest snapshot."""
    loans = latest_per_loan(latest_all).where(F.col("loan_start_date").isNotNull())
    return loans.groupBy("loan_start_date").agg(
        F.count_distinct("loan_id").alias("loans"),
        _double_sum("loan_amt").alias("principal"),
        F.avg("tenure").alias("avg_tenure"),
    )


def survival_curve(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Kaplan-Meier survival against first reaching the threshold, by month on book.

    Each loan leaves the risk set after its event mob (the mob of its first
    snapshot at or over the threshold) or its last observed mob; loans still
    open are right-censored.  One aggregation per loan feeds one histogram of
    (kind, mob) counts, which is all the final window sees.
    """
    bad_date = F.when(F.col("dpd") >= threshold, F.col("snapshot_date"))
    per_loan = silver.groupBy("loan_id").agg(
        F.max("mob").alias("_last"), F.min_by("mob", bad_date).alias("_event"))
    # The event mob never exceeds the last mob, so a loan exits at its event or its end.
    marks = per_loan.select(F.explode(F.array(
        F.struct(F.lit("exit").alias("kind"), F.coalesce("_event", "_last").alias("mob")),
        F.struct(F.lit("event").alias("kind"), F.col("_event").alias("mob")),
        F.struct(F.lit("last").alias("kind"), F.col("_last").alias("mob")),
    )).alias("_m")).select("_m.*").where(F.col("mob").isNotNull())
    hist = cut_lineage(marks.groupBy("kind", "mob").agg(F.count(F.lit(1)).alias("n")))
    spine = hist.where(F.col("kind") == "last").agg(F.max("mob").alias("_max")).where(F.col("_max") >= 1) \
        .select(F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("mob"))
    exits = hist.where(F.col("kind") == "exit").select("mob", F.col("n").alias("_exits"))
    evs = hist.where(F.col("kind") == "event").select("mob", F.col("n").alias("events"))
    table = spine.join(exits, "mob", "left").join(evs, "mob", "left").na.fill(0, subset=["_exits", "events"])
    down = Window.orderBy(F.col("mob").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = table.withColumn("at_risk", F.sum("_exits").over(down).cast("long"))
    factor = F.when(F.col("at_risk") > 0, F.lit(1.0) - F.col("events") / F.col("at_risk")).otherwise(F.lit(1.0))
    with_factor = with_risk.withColumn("_f", factor)
    zeros = F.sum((F.col("_f") <= 0).cast("int")).over(up)
    logs = F.sum(F.when(F.col("_f") > 0, F.log(F.col("_f"))).otherwise(F.lit(0.0))).over(up)
    return with_factor.select(
        "mob", "at_risk", F.col("events").cast("long").alias("events"),
        F.when(zeros > 0, F.lit(0.0)).otherwise(F.exp(logs)).alias("survival"),
    )


def exposure_weighted_curve(silver: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                            cutoff=dt.date(2024, 1, 1)) -> DataFrame:
    """Balance-weighted share past the threshold at each mob, for loans started before ``cutoff``."""
    bad = _is_bad(threshold)
    sums = silver.where(F.col("loan_start_date") < F.lit(cutoff)).groupBy("mob").agg(
        _double_sum("balance").alias("balance"),
        F.coalesce(F.sum(F.when(bad, F.col("balance").cast("double"))), F.lit(0.0)).alias("bad_balance"),
    )
    return sums.withColumn(
        "weighted_bad_rate",
        F.when(F.col("balance") != 0, F.col("bad_balance") / F.col("balance")),
    )


def top_overdue(silver: DataFrame, snapshot, n: int = 20) -> DataFrame:
    """The ``n`` borrowers with the most money overdue at ``snapshot``, ranked.

    Totals per borrower come from a partial aggregation; the top ``n`` is taken
    per partition and merged, so no single task sees all borrowers.
    """
    totals = (
        silver.where((F.col("snapshot_date") == F.lit(snapshot)) & (F.col("overdue_amt") > 0))
        .select(normalise_id("Customer_ID").alias("customer"), "overdue_amt")
        .where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(_double_sum("overdue_amt").alias("total_overdue"), F.count(F.lit(1)).alias("loans"))
    )
    top = totals.orderBy(F.col("total_overdue").desc(), F.col("customer").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_overdue").desc(), F.col("customer").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer", "total_overdue", "loans")


def payment_holidays(silver: DataFrame) -> DataFrame:
    """Snapshots with money overdue but nothing due, whose days past due are undefined."""
    return silver.where(
        (F.col("mob") > 0) & (F.col("overdue_amt") > 0) & (F.col("due_amt") == 0)
    ).select("loan_id", "snapshot_date", "Customer_ID", "mob", "overdue_amt", "dpd")


def prepayments(silver: DataFrame) -> DataFrame:
    """Loans that paid ahead: first month ahead, largest amount ahead, months ahead."""
    ahead = silver.where(F.col("overdue_amt") < 0)
    return ahead.groupBy("loan_id").agg(
        F.min("snapshot_date").alias("first_ahead_snapshot"),
        (-F.min("overdue_amt")).cast("float").alias("max_ahead"),
        F.count(F.lit(1)).alias("snapshots_ahead"),
    )


def bucket_forecast(silver: DataFrame, start_snapshot, steps: int = 12) -> DataFrame:
    """Bucket mix projected ``steps`` months ahead by repeated application of the roll rates.

    One pass over the loans counts both the start and the moves between buckets.
    The counts, at most two per pair of the six buckets, come to the driver,
    where the steps are a few sums.  A bucket with no outgoing moves keeps its
    share.
    """
    counts = _with_earlier_bucket(silver).groupBy(
        "from_bucket", "to_bucket", (F.col("snapshot_date") == F.lit(start_snapshot)).alias("at_start")).count().collect()
    state, moves = Counter(), defaultdict(Counter)
    for source, target, at_start, n in counts:
        state[target] += n if at_start else 0
        if source is not None:
            moves[source][target] += n
    buckets = sorted({b for b, n in state.items() if n} | set(moves) | {b for to in moves.values() for b in to})
    total = sum(state.values())
    shares = {b: state[b] / total if total else 0.0 for b in buckets}
    rows = []
    for step in range(1, steps + 1):
        after = dict.fromkeys(buckets, 0.0)
        for source, share in shares.items():
            leaving = moves.get(source) or {source: 1}
            for target, n in leaving.items():
                after[target] += share * n / sum(leaving.values())
        shares = after
        rows += [(step, b, share) for b, share in shares.items()]
    return silver.sparkSession.createDataFrame(rows, "step int, bucket string, share double")
