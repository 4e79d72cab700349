"""Delinquency measures of a loan snapshot: months on book, missed instalments,
first missed date, days past due, and the label and bucket built on them.

Evaluation order matters and is kept by :func:`loanlake.operators.loans.derive_delinquency`:
missed instalments are computed on the raw amounts, then NULL numbers become 0,
then the first missed date and days past due follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def installments_missed(overdue_amt: Column | str = "overdue_amt",
                        due_amt: Column | str = "due_amt") -> Column:
    """Overdue over due, rounded up, as int; NULL when either is NULL or due is 0.

    The amounts are the 32-bit floats of silver, so 999.99 over 333.33 rounds
    up to 4.  Negative results (paid ahead) are kept.
    """
    return F.ceil(F.try_divide(_c(overdue_amt), _c(due_amt))).try_cast("int")


def first_missed_date(snapshot_date: Column | str = "snapshot_date",
                      missed: Column | str = "installments_missed") -> Column:
    """The snapshot moved back ``missed`` calendar months; NULL unless missed > 0."""
    m = _c(missed)
    return F.when(m > 0, F.add_months(_c(snapshot_date), -m))


def days_past_due(overdue_amt: Column | str = "overdue_amt",
                  snapshot_date: Column | str = "snapshot_date",
                  first_missed: Column | str = "first_missed_date") -> Column:
    """Calendar days since the first missed date when money is overdue, else 0.

    NULL when money is overdue but no instalment counts as missed (nothing was
    due that month), so such rows are never judged late.
    """
    return F.when(
        _c(overdue_amt) > 0, F.datediff(_c(snapshot_date), _c(first_missed))
    ).otherwise(F.lit(0)).cast("int")


def at_or_over(dpd: Column | str, threshold: int | Column) -> Column:
    """1 when days past due reach the threshold (inclusive), else 0; NULL gives 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(_c(dpd) >= t, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_def(dpd: int, mob: int) -> str:
    """Name of a label definition, e.g. ``30dpd_6mob``."""
    return f"{dpd}dpd_{mob}mob"


# Days-past-due buckets, in severity order, with their inclusive lower bounds.
DPD_BUCKETS = ["current", "1-29", "30-59", "60-89", "90+"]


def dpd_bucket(dpd: Column | str = "dpd") -> Column:
    """Bucket of a days-past-due value; ``unknown`` when it is NULL."""
    d = _c(dpd)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d < 1, F.lit("current"))
        .when(d < 30, F.lit("1-29"))
        .when(d < 60, F.lit("30-59"))
        .when(d < 90, F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )
