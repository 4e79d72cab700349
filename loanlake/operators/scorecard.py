"""Ranks and bins of whole feature columns, for choosing and encoding scorecard features.

Values are counted first and the distinct ones dealt out in order, so ranks are exact
without one task seeing a whole column: each part only needs to know how many values
lie in the parts before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.session import cut_lineage

BINS = 10
# A share of good or bad labels below this counts as this, so that its logarithm is finite.
LEAST_SHARE = 0.0001
# Ranks, as shares of a column, that differ at all have a greater sum of squares about their mean.
ROUNDING = 1e-20


def unpivoted(rows: DataFrame, *keep: str, columns: list[str] | None = None) -> DataFrame:
    """(*keep, feature, value): one row per feature of each row."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns or schemas.FEATURES]
    return rows.select(*keep, F.explode(F.array(*pairs)).alias("pair")).select(*keep, "pair.*")


def with_counts_below(counts: DataFrame) -> DataFrame:
    """Add ``below`` and ``all``: values of the feature that are smaller, and all of it.

    Takes (feature, value, n, ...) with distinct, non-NULL values and their number ``n``.
    """
    parts = cut_lineage(counts.repartitionByRange("feature", "value")).withColumn("part", F.spark_partition_id())
    sizes = parts.groupBy("feature", "part").agg(F.sum("n").alias("size"))
    feature = Window.partitionBy("feature")
    before = sizes.select("feature", "part", F.sum("size").over(feature).alias("all"), F.coalesce(
        F.sum("size").over(feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    own = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.join(before, ["feature", "part"])
            .withColumn("below", F.col("before") + F.coalesce(F.sum("n").over(own), F.lit(0))).drop("part", "before"))


def rank_correlations(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rank correlation of every pair of features, over the rows in which both are known.

    Equal values share the mean of their positions.  NULL where fewer than two rows
    have both, or one side's ranks are all equal in them.
    """
    columns = sorted(columns or schemas.FEATURES)
    rows = cut_lineage(features.select(*columns)).withColumn("row", F.monotonically_increasing_id())
    values = unpivoted(rows, "row", columns=columns).where("value is not null")
    counts = with_counts_below(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    # Positions as shares of the column keep the sums small; correlation ignores scale.
    ranks = counts.select("feature", "value", ((F.col("below") + (F.col("n") + 1) / 2) / F.col("all")).alias("rank"))
    wide = cut_lineage(values.join(ranks, ["feature", "value"]).groupBy("row").agg(
        *(F.max(F.when(F.col("feature") == c, F.col("rank"))).alias(c) for c in columns)))
    spark = features.sparkSession
    pairs = spark.createDataFrame([*combinations(columns, 2)], "feature_a string, feature_b string")
    parts = wide.select(*columns).mapInArrow(partial(_moments, columns), "feature_a string, feature_b string, n long, "
                            "mean_a double, mean_b double, ab double, aa double, bb double")
    pair = Window.partitionBy("feature_a", "feature_b")
    mean = lambda c: F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair)
    # How far the mean of a batch lies from that of all rows.
    parts = parts.withColumns({"off_a": F.col("mean_a") - mean("mean_a"), "off_b": F.col("mean_b") - mean("mean_b")})
    about = lambda own, x, y: F.sum(F.col(own) + F.col("n") * F.col(x) * F.col(y)).alias(own)
    sums = parts.groupBy("feature_a", "feature_b").agg(
        F.sum("n").alias("rows"), about("ab", "off_a", "off_b"), about("aa", "off_a", "off_a"), about("bb", "off_b", "off_b"))
    r = F.col("ab") / (F.sqrt("aa") * F.sqrt("bb"))
    varied = (F.col("aa") > ROUNDING) & (F.col("bb") > ROUNDING)
    return pairs.join(sums, ["feature_a", "feature_b"], "left").select(
        "feature_a", "feature_b", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("rank_correlation"))


def _moments(columns: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and pair of columns, over the rows that have both: their number, the means, and sums of products about them."""
    for batch in batches:
        ranks = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        known = ~np.isnan(ranks)
        for at, name in enumerate(columns[1:], 1):
            both = known[:, :at] & known[:, at:at + 1]
            n = both.sum(axis=0)
            mean = lambda x: np.where(both, x, 0).sum(axis=0) / np.maximum(n, 1)
            a, b = ranks[:, :at], ranks[:, at:at + 1]
            mean_a, mean_b = mean(a), mean(b)
            a, b = np.where(both, a - mean_a, 0), np.where(both, b - mean_b, 0)
            found = n > 0
            sums = [x[found] for x in (n, mean_a, mean_b, (a * b).sum(axis=0), (a * a).sum(axis=0), (b * b).sum(axis=0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(columns[:at])[found], pa.string()), pa.array([name] * int(found.sum()), pa.string()), *map(pa.array, sums)],
                ["feature_a", "feature_b", "n", "mean_a", "mean_b", "ab", "aa", "bb"])


def evidence_bins(training: DataFrame, columns: list[str] | None = None, bins: int = BINS) -> DataFrame:
    """Weight of evidence per feature bin, and information value per feature, against ``label``.

    Bin edges are the values at every ``1 / bins`` of a feature's sorted values; bin j
    holds what lies above edge j - 1, up to edge j, and bin 0 the NULLs.
    """
    values = unpivoted(training, "label", columns=columns)
    tally = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("bad")]
    counts = cut_lineage(with_counts_below(values.where("value is not null").groupBy("feature", "value").agg(*tally)))
    at = F.ceil(F.col("edge") * F.col("all") / bins)
    # At most ``bins`` rows per feature.
    edges = counts.withColumn("edge", F.explode(F.sequence(F.lit(1), F.lit(bins)))).where(
        (F.col("below") < at) & (at <= F.col("below") + F.col("n"))).groupBy("feature").agg(
        F.sort_array(F.collect_list(F.struct("edge", "value"))).alias("edges"))
    upper = F.element_at(F.filter("edges", lambda e: e["value"] >= F.col("value")), 1)
    known = counts.join(F.broadcast(edges), "feature").select("feature", upper["edge"].alias("bin"), upper["value"].alias("upper_edge"), "n", "bad")
    missing = values.where("value is null").groupBy("feature").agg(*tally).select(
        "feature", F.lit(0).alias("bin"), F.lit(None).cast("double").alias("upper_edge"), "n", "bad")
    binned = known.unionByName(missing).groupBy("feature", "bin", "upper_edge").agg(F.sum("n").alias("labels"), F.sum("bad").alias("bad"))
    feature = Window.partitionBy("feature")
    share = lambda part: F.greatest(F.lit(LEAST_SHARE), F.coalesce(F.try_divide(part, F.sum(part).over(feature)), F.lit(0.0)))
    shares = binned.withColumns({"good_share": share(F.col("labels") - F.col("bad")), "bad_share": share(F.col("bad"))})
    woe = F.ln(F.col("good_share") / F.col("bad_share"))
    return shares.select("feature", "bin", "upper_edge", "labels", "bad", woe.alias("woe"),
                         F.sum((F.col("good_share") - F.col("bad_share")) * woe).over(feature).alias("information_value"))
