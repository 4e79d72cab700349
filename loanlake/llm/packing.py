"""Balanced shards by vector bin packing over bytes, tokens and rows.

Documents with equal texts form a group.  Large groups are units of their own, and
only those that would not fit a shard are cut into pieces; small groups are bundled
by a hash.  So the number of units is bounded however many documents
there are, and only their sizes reach the driver, which places each unit on the
shard whose residual capacity has the highest dot product with the unit's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.session import cut_lineage

# A group above this share of the bytes, tokens or rows is a unit of its own.
OWN = 1 / 2048
# A group above this share of a shard leaves no room to balance it and is cut; so many pieces fill a shard.
FULL, PIECES = 0.95, 64
# Rows of one unit that are numbered together.
LOT = 1_000_000
# Bundles of small groups: one per this many rows, within these limits.
ROWS_PER_BUNDLE, BUNDLES = 100_000, (4096, 262_144)
_SIZES = ("size", "tokens", "n")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; ``sizes`` has a row per unit and a column per dimension, the bytes first."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    residual = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), np.int64)
    for unit in np.argsort(-share.max(axis=1), kind="stable"):
        # Room is a matter of bytes; tokens and rows only steer, as a group of short texts may take many rows.
        fits = residual[:, 0] >= share[unit, 0]
        score = residual @ share[unit] if fits.any() else residual[:, 0]
        shard = int(np.argmax(np.where(fits | ~fits.any(), score, -np.inf)))
        chosen[unit] = shard
        residual[shard] -= share[unit]
    return chosen


def pack(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, tokens, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one (0 bytes for a null text);
    ``slot`` numbers a shard's rows from 0 without gaps.  Equal texts share a
    shard unless their group alone would not fit one.  Null ids and repeated
    rows are placed like any other; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("group"), F.monotonically_increasing_id().alias("row")))
    groups = rows.groupBy("group", "text_crc32").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    if not total[2]:
        return rows.select("doc_id", "size", "tokens", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*(F.col(name) / F.lit(float(max(all_, 1))) for name, all_ in zip(_SIZES, total)))
    # At most 3 / OWN groups can exceed the share in one of the three dimensions.
    large = groups.where(share > OWN).select(
        "group", "text_crc32",
        F.when(share * shards > FULL, F.least(F.ceil(share * shards * PIECES), F.col("n"))).otherwise(1).cast("int").alias("pieces"))
    lots = int(total[2] / shards // LOT) + 1
    bundles = int(min(max(total[2] / ROWS_PER_BUNDLE, BUNDLES[0]), BUNDLES[1]))
    units = cut_lineage(rows.join(F.broadcast(large), ["group", "text_crc32"], "left").withColumn(
        "unit", F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(bundles)))
        .otherwise(F.xxhash64("group", F.pmod(F.xxhash64("row"), "pieces"))))
        .withColumn("lot", F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64("row", F.lit("lot")), F.lit(lots))))
        .drop("group", "pieces"))
    sizes = units.groupBy("unit", "lot").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).orderBy("unit", "lot").toPandas()
    whole = sizes.groupby("unit")[list(_SIZES)].sum()
    shard = dict(zip(whole.index, place(whole.to_numpy(float), shards).tolist()))
    sizes["shard"] = sizes["unit"].map(shard)
    sizes["before"] = sizes.groupby("shard")["n"].cumsum() - sizes["n"]
    columns = ("unit", "lot", "shard", "before")
    plan = docs.sparkSession.createDataFrame(
        list(zip(*(sizes[c].astype(int).tolist() for c in columns))), "unit long, lot long, shard int, before long")
    within = F.row_number().over(Window.partitionBy("unit", "lot").orderBy("doc_id", "row"))
    return units.join(F.broadcast(plan), ["unit", "lot"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", (F.col("before") + within - 1).alias("slot"))

