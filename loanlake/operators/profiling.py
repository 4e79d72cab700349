"""Profiles, sketches and drift of the feature store and ledger.

Approximate statistics use Spark's mergeable sketches (quantile summaries,
HyperLogLog++, frequent items), which aggregate partially on every executor
and merge small summaries, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.functions.dates import is_first_of_month
from loanlake.operators.customers import unpivot_metrics
from loanlake.session import cut_lineage

# Relative rank error of the quantile sketches is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
FEATURE_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def feature_stats(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per feature: rows, NULLs, min, max, mean and sample standard deviation, in one pass."""
    columns = columns or schemas.FEATURES
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
        ]
    wide = features.agg(*aggs)
    for c in columns:
        wide = wide.withColumn(f"{c}__rows", F.col("_rows"))
    return unpivot_metrics(wide, columns, ["rows", "nulls", "min", "max", "mean", "stddev"],
                           "feature", ["rows", "nulls", "min", "max", "mean", "stddev"])


def feature_quantiles(features: DataFrame, columns: list[str] | None = None,
                      percentiles: list[float] | None = None) -> DataFrame:
    """Approximate percentiles of every feature, each an actual value of the feature."""
    columns = columns or schemas.FEATURES
    percentiles = percentiles or FEATURE_PERCENTILES
    names = [f"p{int(round(q * 100)):02d}" for q in percentiles]
    wide = features.agg(*[
        F.percentile_approx(F.col(c).cast("double"), percentiles, QUANTILE_ACCURACY).alias(c)
        for c in columns
    ])
    rows = [F.struct(F.lit(c).alias("feature"),
                     *[F.col(c)[i].alias(n) for i, n in enumerate(names)]) for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("_q")).select("_q.*")


def distinct_customers_by_month(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per first-of-month snapshot."""
    return (
        ledger.where(is_first_of_month("snapshot_date") & F.col("Customer_ID").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.approx_count_distinct("Customer_ID", relative_error).alias("customers"))
    )


def dpd_quantiles_by_mob(silver: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of dpd among late rows, per mob."""
    return (
        silver.where(F.col("dpd") > 0)
        .groupBy("mob")
        .agg(F.count(F.lit(1)).alias("late_rows"),
             F.percentile_approx("dpd", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
        .select("mob", "late_rows", F.col("_q")[0].cast("int").alias("p50_dpd"),
                F.col("_q")[1].cast("int").alias("p90_dpd"))
    )


def heavy_hitters(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Borrowers holding at least ``share`` of all ledger rows, with exact row counts.

    First pass: a frequent-items sketch (bounded by 1 / support entries per
    partition) proposes candidates.  Second pass: exact counts for just those
    candidates.  Neither pass shuffles the whole set of borrowers.  The sketch
    takes no support below 0.0001, so a smaller ``share`` than 0.00012 is refused.
    """
    if share < 1.2e-4:
        raise ValueError(f"share must be at least 0.00012, not {share}")
    spark = ledger.sparkSession
    total = ledger.count()
    if total == 0:
        return spark.createDataFrame([], "Customer_ID string, rows bigint")
    support = share * 0.9
    items = ledger.select("Customer_ID").where(F.col("Customer_ID").isNotNull()) \
        .stat.freqItems(["Customer_ID"], support).collect()[0][0]
    candidates = [c for c in items if c is not None]
    if not candidates:
        return spark.createDataFrame([], "Customer_ID string, rows bigint")
    counts = ledger.where(F.col("Customer_ID").isin(candidates)).groupBy("Customer_ID") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share * total))


def _long_features(dated: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, snapshot_date, value) rows, one per feature of each dated row."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                        for c in columns])
    return dated.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date", F.explode(entries).alias("_e")
    ).select("_e.feature", "snapshot_date", "_e.value")


def decile_edges(values: DataFrame, margin: float = 0.001) -> DataFrame:
    """Exact decile edges per feature: the values at ranks ceil(k * n / 10), k = 1..9.

    A quantile sketch brackets each edge between two values; only the values
    inside the brackets (a small share of the data) are counted exactly, so
    no feature's values are gathered into one task.
    """
    qs = [k / 10 for k in range(1, 10)]
    lows = [max(q - margin, 0.0) for q in qs]
    highs = [min(q + margin, 1.0) for q in qs]
    # One row per feature: bounded by the schema, computed once and broadcast.
    sketch = cut_lineage(values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", lows, QUANTILE_ACCURACY).alias("lo"),
        F.percentile_approx("value", highs, QUANTILE_ACCURACY).alias("hi"),
    ))
    with_bounds = values.join(F.broadcast(sketch), "feature")
    below = with_bounds.groupBy("feature").agg(
        *[F.count_if(F.col("value") < F.col("lo")[k]).alias(f"b{k}") for k in range(9)]
    )
    inside = with_bounds.select(
        "feature", "value",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(8)),
                           lambda k: (F.col("value") >= F.col("lo")[k]) & (F.col("value") <= F.col("hi")[k]))
                  ).alias("k"),
    ).groupBy("feature", "k", "value").agg(F.count(F.lit(1)).alias("c"))
    target = sketch.join(below, "feature").select(
        "feature", F.posexplode(F.array(*[
            F.struct(F.col(f"b{k}").alias("below"),
                     F.ceil(F.lit(k + 1) * F.col("n") / F.lit(10)).alias("rank"))
            for k in range(9)])).alias("k", "_t")
    ).select("feature", "k", "_t.below", "_t.rank")
    w = Window.partitionBy("feature", "k").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.join(target, ["feature", "k"]).withColumn("cum", F.col("below") + F.sum("c").over(w))
    hit = cum.where(F.col("cum") >= F.col("rank")).groupBy("feature", "k").agg(F.min("value").alias("edge"))
    return hit.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("k", "edge"))).alias("_e")) \
        .select("feature", F.transform("_e", lambda s: s["edge"]).alias("edges"))


def population_stability(dated: DataFrame, columns: list[str] | None = None,
                         baseline_year: int = 2023, floor: float = 0.0001) -> DataFrame:
    """PSI of each feature per snapshot month after the baseline year.

    Bins are the baseline's exact decile edges (value in (edge j-1, edge j]),
    NULL being its own bin; shares below ``floor`` are raised to ``floor``.
    """
    columns = columns or schemas.FEATURES
    # Read several times below (sketch, counts, bins): materialise the feature rows once.
    dated = cut_lineage(dated.where(F.col("snapshot_date").isNotNull()).select("snapshot_date", *columns))
    long = _long_features(dated, columns)
    is_base = F.year("snapshot_date") == baseline_year
    # One row of nine edges per feature: bounded by the schema, computed once and broadcast.
    edges = cut_lineage(decile_edges(long.where(is_base & F.col("value").isNotNull()).select("feature", "value")))
    binned = long.join(F.broadcast(edges), "feature", "left").select(
        "feature", "snapshot_date",
        F.when(F.col("value").isNull(), F.lit(-1))
        .otherwise(F.size(F.filter(F.coalesce(F.col("edges"), F.array().cast("array<double>")),
                                   lambda e: F.col("value") > e))).alias("bin"),
    )
    # One count per (feature, month, bin): at most features x months x 11 rows.
    counted = cut_lineage(binned.groupBy("feature", "snapshot_date", "bin").agg(F.count(F.lit(1)).alias("_c")))
    base = counted.where(is_base).groupBy("feature", "bin").agg(F.sum("_c").alias("_bc"))
    base_share = base.withColumn("e", F.col("_bc") / F.sum("_bc").over(Window.partitionBy("feature")))
    later = counted.where(F.year("snapshot_date") > baseline_year)
    counts = later.select("feature", "snapshot_date", "bin", F.col("_c").alias("_mc"))
    totals = later.groupBy("feature", "snapshot_date").agg(F.sum("_c").cast("long").alias("rows"))
    grid = totals.select("feature", "snapshot_date", "rows",
                         F.explode(F.sequence(F.lit(-1), F.lit(9))).alias("bin"))
    # The baseline shares hold at most eleven rows per feature.
    shares = (grid.join(counts, ["feature", "snapshot_date", "bin"], "left")
              .join(F.broadcast(base_share.select("feature", "bin", "e")), ["feature", "bin"], "left"))
    a = F.greatest(F.coalesce(F.col("_mc"), F.lit(0)) / F.col("rows"), F.lit(floor))
    e = F.greatest(F.coalesce(F.col("e"), F.lit(0.0)), F.lit(floor))
    return shares.groupBy("feature", "snapshot_date").agg(
        F.first("rows").alias("rows"), F.sum((a - e) * F.log(a / e)).alias("psi")
    )
