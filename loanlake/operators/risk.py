"""Forward-looking risk of the loan portfolio, from silver loan_daily with one row per loan and month.

What is said about a month rests on rows up to that month only, so a report can be
rebuilt later with the same figures.  Per-loan steps see one loan's months; borrowers
are reduced to one row per month first, so a very large one is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.cleaning import normalise_id
from loanlake.functions.delinquency import dpd_bucket

DEFAULT_DPD = 90
HORIZON = 12


def month_number(date: Column | str) -> Column:
    """Calendar months since year 0, to count distances between months."""
    return F.year(date) * 12 + F.month(date)


def _months(keys: list[str], first: int, last: int):
    """Window over the rows of ``keys`` whose month lies ``first`` to ``last`` months from the row's own."""
    return Window.partitionBy(*keys).orderBy("month").rangeBetween(first, last)


def with_defaults(silver: DataFrame, dpd: int = DEFAULT_DPD, horizon: int = HORIZON) -> DataFrame:
    """Add ``month`` and ``defaults``: whether the loan is ``dpd`` days past due now or within ``horizon`` months."""
    late = F.coalesce(F.col("dpd") >= dpd, F.lit(False))
    return silver.withColumn("month", month_number("snapshot_date")).withColumn(
        "defaults", F.max(late).over(_months(["loan_id"], 0, horizon)))


def expected_exposure(silver: DataFrame, dpd: int = DEFAULT_DPD, horizon: int = HORIZON) -> DataFrame:
    """Balance expected to default within ``horizon`` months, per month and days-past-due bucket.

    The rate of a bucket comes from its rows that were ``horizon`` months old by then,
    so their outcomes were known.
    """
    buckets = with_defaults(silver, dpd, horizon).groupBy("snapshot_date", "month", dpd_bucket("dpd").alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("balance").cast("double")).alias("balance"), F.count_if("defaults").alias("defaults"))
    known = _months(["bucket"], Window.unboundedPreceding, -horizon)
    seen = buckets.withColumns({"observed": F.coalesce(F.sum("loans").over(known), F.lit(0)), "bad": F.sum("defaults").over(known)})
    rate = F.try_divide("bad", "observed")
    return seen.select("snapshot_date", "bucket", "loans", "balance", F.col("observed").cast("long").alias("observed"),
                       rate.alias("default_rate"), (F.col("balance") * rate).alias("expected_default_balance"))


def loss_provisions(silver: DataFrame, dpd: int = DEFAULT_DPD, horizon: int = HORIZON) -> DataFrame:
    """Provision per month and bucket: the balance expected to default times the share lost in past defaults.

    A loan's loss is judged once ``horizon`` months have passed since it first was
    ``dpd`` days past due: its balance then, less what it paid in those months.
    """
    loan = Window.partitionBy("loan_id")
    rows = silver.withColumn("month", month_number("snapshot_date")).withColumn(
        "since", F.min(F.when(F.col("dpd") >= dpd, F.col("month"))).over(loan)).where("month between since and since + " + str(horizon))
    now = F.col("month") == F.col("since")
    defaults = rows.groupBy(F.col("since").alias("month")).agg(
        F.count_if(now).alias("loans"), F.sum(F.when(now, F.col("balance").cast("double"))).alias("exposure"),
        F.coalesce(F.sum(F.when(~now, F.col("paid_amt").cast("double"))), F.lit(0.0)).alias("repaid"))
    exposure = expected_exposure(silver, dpd, horizon).withColumn("month", month_number("snapshot_date"))
    # One row per month from here on.
    known = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, -horizon)
    past = exposure.select("month").distinct().join(defaults, "month", "left").select(
        "month", F.coalesce(F.sum("loans").over(known), F.lit(0)).alias("defaulted_loans"),
        (1 - F.try_divide(F.sum("repaid").over(known), F.sum("exposure").over(known))).alias("lost"))
    rate = F.when(F.col("lost").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "lost")))
    return exposure.join(past, "month").select(
        "snapshot_date", "bucket", "balance", "expected_default_balance", "defaulted_loans",
        rate.alias("loss_rate"), (F.col("expected_default_balance") * rate).alias("provision"))


def roll_rates_by_vintage(silver: DataFrame) -> DataFrame:
    """Moves between buckets in consecutive months, per quarter in which the loans started.

    A loan's quarter is that of its earliest start date over all months, so it never changes.
    """
    loan = Window.partitionBy("loan_id")
    month = loan.orderBy("month")
    rows = silver.select("loan_id", month_number("snapshot_date").alias("month"), dpd_bucket("dpd").alias("to_bucket"),
                         F.trunc(F.min("loan_start_date").over(loan), "quarter").alias("vintage"))
    moves = rows.select("vintage", "to_bucket", F.when(
        F.lag("month").over(month) == F.col("month") - 1, F.lag("to_bucket").over(month)).alias("from_bucket")).where("from_bucket is not null")
    counts = moves.groupBy("vintage", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("vintage", "from_bucket"))
    return counts.withColumn("share", F.col("transitions") / leaving)


def behaviour_features(silver: DataFrame, threshold: int = 30, recent: int = 6) -> DataFrame:
    """How each borrower repays, per month with loans on book; later rows never change earlier values.

    Customer ids are compared without outer white space and in upper case.  Windows
    count calendar months, so months without rows are part of them.
    """
    rows = silver.where("Customer_ID is not null").select(
        normalise_id("Customer_ID").alias("customer"), "snapshot_date", "loan_id", "dpd", *(
            F.col(c).cast("double").alias(c) for c in ("balance", "paid_amt", "due_amt")))
    months = rows.groupBy("customer", "snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance"), F.max("dpd").alias("dpd"),
        F.sum("paid_amt").alias("paid"), F.sum("due_amt").alias("due")).withColumn("month", month_number("snapshot_date"))
    # A loan counts from the month in which the borrower first has it.
    new = rows.groupBy("customer", "loan_id").agg(F.min("snapshot_date").alias("snapshot_date")).groupBy(
        "customer", "snapshot_date").agg(F.count(F.lit(1)).alias("new"))
    lately, so_far = _months(["customer"], 1 - recent, 0), _months(["customer"], Window.unboundedPreceding, 0)
    return months.join(new, ["customer", "snapshot_date"], "left").select(
        "customer", "snapshot_date", "loans", "balance", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("loans_to_date"),
        F.max("dpd").over(lately).alias(f"max_dpd_{recent}m"),
        F.try_divide(F.sum("paid").over(lately), F.sum("due").over(lately)).alias(f"paid_share_{recent}m"),
        (F.col("month") - F.max(F.when(F.col("dpd") >= threshold, F.col("month"))).over(so_far)).cast("int").alias("months_since_bad"))
