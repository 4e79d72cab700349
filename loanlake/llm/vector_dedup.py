"""Near-duplicate embeddings by cosine, found among all pairs, tile by tile.

Vectors are scaled to length one and dealt into tiles, and every two tiles are
compared by a matrix product, so no pair is missed wherever its vectors lie.
Products in single precision settle all pairs but those at the threshold, which are
computed again in double precision.  The time grows with the square of the number
of different vectors; a task holds two tiles and a strip of their products.

Equal vectors count as one node with a weight, and tiles give counts and the
smallest ids reached rather than pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import texts_of
from loanlake.operators.graph import connected_components
from loanlake.session import cut_lineage

#: Fewest vectors that are worth a tile of their own.
CELL = 512
# Most vectors of a tile, and most numbers in them; they bound a task's memory.
TILE = 65_536
_NUMBERS = 1 << 22
# A small table is cut into this many tiles, to keep several tasks busy.
_TILES = 8
# Rows compared at a time inside a task.
_STRIP = 256


def near_pairs(unit: np.ndarray, single: np.ndarray, rows: slice, columns: slice, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, columns, links): the vectors that have a link of at least ``cosine``, and which of them are linked.

    ``single`` holds the vectors ``unit`` in single precision.
    """
    # More than the rounding of a product in single precision.
    slack = (unit.shape[1] + 8) * 2.0 ** -22
    product = single[rows] @ single[columns].T
    near = product >= np.float32(cosine - slack)
    i = np.flatnonzero(near.any(axis=1))
    j = np.flatnonzero(near[i].any(axis=0))
    links, product = near[np.ix_(i, j)], product[np.ix_(i, j)]
    i, j = i + rows.start, j + columns.start
    a, b = np.nonzero(links & (product <= np.float32(cosine + slack)))
    for at in range(0, len(a), 1 << 16):
        p, q = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        links[p, q] = np.einsum("ij,ij->i", unit[i[p]], unit[j[q]]) >= cosine
    return i, j, links


def lowest_linked(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id of the component of each row and column, following links inside the matrix."""
    last = np.iinfo(np.int64).max
    low_left, low_right = left, right
    while True:
        new_left = np.minimum(low_left, np.where(links, low_right, last).min(axis=1, initial=last))
        new_right = np.minimum(low_right, np.where(links, new_left[:, None], last).min(axis=0, initial=last))
        if (new_left == low_left).all() and (new_right == low_right).all():
            return low_left, low_right
        low_left, low_right = new_left, new_right


def tile_links(unit: np.ndarray, weight: np.ndarray, split: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(n, low): the weight that each vector is linked with, and the first vector it reaches.

    Vectors before ``split`` are compared with those from there on; if it is 0, all are compared with each other.
    """
    single = unit.astype(np.float32)
    count, low = np.zeros(len(unit), np.int64), np.arange(len(unit))
    for at in range(0, split or len(unit), _STRIP):
        rows = slice(at, min(at + _STRIP, split or len(unit)))
        i, j, links = near_pairs(unit, single, rows, slice(split or at, len(unit)), cosine)
        links &= i[:, None] < j
        if not links.any():
            continue
        # Weights are whole numbers far below 2^53.
        whole = links.astype(float)
        count[i] += (whole @ weight[j]).astype(np.int64)
        count[j] += (weight[i] @ whole).astype(np.int64)
        while True:
            low_i, low_j = lowest_linked(links, low[i], low[j])
            lower = np.arange(len(unit))
            np.minimum.at(lower, np.concatenate([low[i], low[j]]), np.concatenate([low_i, low_j]))
            if (lower[low] == low).all():
                break
            # Vectors outside the strip follow the one that stood for them.
            low = lower[low]
    return count, low


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    # Scaled by the largest number first, so that no square overflows or vanishes.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        size, first, second = (table.column(c)[0].as_py() for c in ("size", "first", "second"))
        table = table.select(["tile", "vec_id", "weight", "embedding"]).sort_by([("tile", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        ids, weight = table.column("vec_id").to_numpy(), table.column("weight").to_numpy()
        split = int(np.searchsorted(table.column("tile").to_numpy(), second)) if first != second else 0
        if first != second and split in (0, len(ids)):
            return pa.table({"vec_id": ids[:0], "n": weight[:0], "low": ids[:0]})
        count, low = tile_links(_unit(table.column("embedding").combine_chunks(), size), weight, split, cosine)
        linked = count > 0
        return pa.table({"vec_id": ids[linked], "n": count[linked], "low": ids[low[linked]]})

    return run


def _found_links(heads: DataFrame, cosine: float, cell_size: int) -> DataFrame:
    """(vec_id, n, low): per two tiles, how many vectors each one is linked with, and one that stands for all it reaches there."""
    count, size = heads.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    most = max(min(TILE, _NUMBERS // (size or 1)), 1)
    tiles = max(-(-count // most), min(_TILES, -(-count // cell_size)), 1)
    # Each tile meets every other once.
    dealt = (texts_of(heads, "vec_id", "weight", "embedding")
             .withColumn("size", F.size("embedding"))
             .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
             .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other")).drop("other"))
    return dealt.groupBy("size", "first", "second").applyInArrow(_compare(cosine), "vec_id long, n long, low long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, cell_size: int = CELL) -> DataFrame:
    """Links and classes of vectors with at least ``cosine``.

    Takes ``vec_id`` (long) and ``embedding`` (array of numbers).  Returns per row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable, itself included) and ``kept`` (whether it is that id).
    Null, empty or zero vectors and those with null or non-finite numbers have
    no links, nor have rows without an id; vectors of different lengths are
    never linked.  Rows that repeat an id are expected to repeat its vector.
    """
    # Single-precision vectors are kept and shuffled as such.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    values = F.col("embedding").cast(kind)
    unfit = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select("vec_id", values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda v: v != 0) & ~unfit)
    heads = cut_lineage(rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight")))
    found = cut_lineage(_found_links(heads, cosine, cell_size))
    copies = cut_lineage(rows.join(heads.select("embedding", F.col("vec_id").alias("head"), "weight"), "embedding")
                         .select("vec_id", "head", "weight"))
    classes = connected_components(
        found.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))
        .unionByName(copies.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))).withColumnRenamed("node", "vec_id")
    others = found.groupBy(F.col("vec_id").alias("head")).agg(F.sum("n").alias("n"))
    links = copies.join(others, "head", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")).dropDuplicates(["vec_id"])
    return (vectors.select("vec_id").join(links, "vec_id", "left").join(classes, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"), F.col("component").isNull().alias("kept")))
