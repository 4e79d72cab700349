"""Near-duplicate documents by MinHash.

One permutation of the shingle hashes is cut into bins; the smallest hash of a
bin is its signature value, and an empty bin borrows the value of a filled bin
chosen by a fixed random order of its own (optimal densification), so short
texts keep unbiased signatures.  Bands of bins are bucket keys.  A bucket does
not give all its pairs: its members are linked to a few centres (a star), so the
number of candidates grows with the members, not with their square.
Candidates are confirmed on the whole shingle sets, and confirmed links are
followed to classes.  Where a bucket then still holds several classes, its members
are compared with all those of other classes, in blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.vector_dedup import lowest_linked
from loanlake.llm.words import mix, shingle_hashes, small_batches, texts_of, word_hashes
from loanlake.operators.graph import connected_components
from loanlake.operators.joins import join_small
from loanlake.session import cut_lineage

BANDS, ROWS = 32, 5
# Buckets are keyed by one band, and again by up to this many neighbouring ones.
LEVELS = 4
# Shingles in a block of documents that are compared with one another, about.
BLOCK = 200_000
_BINS = BANDS * ROWS
_EDGES = np.array([(i << 64) // _BINS for i in range(_BINS)], np.uint64)
# For each bin, the order in which it looks at the others when it is empty.
_ORDER = mix(np.arange(1, _BINS * _BINS + 1, dtype=np.uint64)).reshape(_BINS, _BINS)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle."""
    if not len(words):
        return words
    hashes = np.sort(shingle_hashes(words, min(width, len(words))))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a non-empty, sorted shingle set."""
    at = np.searchsorted(shingles, _EDGES)
    after = np.append(at[1:], len(shingles))
    filled = np.flatnonzero(after > at)
    values = np.zeros(_BINS, np.uint64)
    values[filled] = shingles[at[filled]]
    if len(filled) < _BINS:
        empty = np.flatnonzero(after == at)
        donor = filled[np.argmin(_ORDER[np.ix_(empty, filled)], axis=1)]
        values[empty] = values[donor]
    return values


def _texts(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    words, offsets = word_hashes(batch.column("text"))
    for begin, end in zip(offsets[:-1], offsets[1:]):
        yield shingle_set(words[begin:end], width)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, same, bands): ``same`` is equal for equal shingle sets only.

    Texts without words have no bands, and ``same`` is NULL.
    """
    def sign(batches):
        import hashlib
        for batch in small_batches(batches, "text"):
            sizes, same, bands = [], [], []
            for shingles in _texts(batch, width):
                sizes.append(len(shingles))
                if len(shingles):
                    same.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(shingle_hashes(signature(shingles), ROWS)[::ROWS].view(np.int64))
                else:
                    same.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])

    return texts_of(docs, "doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same binary, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the whole set of distinct shingle hashes of each text."""
    def shingle(batches):
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.view(np.int64) for s in _texts(batch, width)], pa.list_(pa.int64()))],
                ["doc_id", "shingles"])

    return texts_of(docs, "doc_id", "text").mapInArrow(shingle, "doc_id long, shingles array<long>")


def star_candidates(signed: DataFrame) -> DataFrame:
    """Distinct (a, b, smaller, larger) candidates: members of a bucket with its centres.

    One centre is the smallest id; two more are picked at random per bucket.  In a
    large bucket many members are less similar to its centres than to one
    another, so documents that share a bucket meet again in narrower ones, keyed
    by two, three and four neighbouring bands, each with centres of its own.
    """
    alone = (signed.select(F.posexplode("bands").alias("band", "key")).groupBy("band", "key").count()
             .where("count > 1"))
    met = (signed.select("doc_id", F.posexplode("bands").alias("band", "key"))
           .join(alone, ["band", "key"], "left_semi").select("doc_id").distinct())
    wrapped = F.concat("bands", F.slice("bands", 1, LEVELS))
    keys = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LEVELS)), lambda level: F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(level, band, F.slice(wrapped, band, level)))))
    members = signed.join(met, "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode(keys).alias("key"))
    me = F.struct("doc_id", "n_shingles")
    centres = (members.groupBy("key")
               .agg(F.min(me).alias("first"), F.count(F.lit(1)).alias("members"),
                    F.min_by(me, F.xxhash64("doc_id", "key")).alias("second"),
                    F.max_by(me, F.xxhash64("doc_id", "key")).alias("third"))
               .where("members > 1"))
    pairs = (members.join(centres, "key")
             .select("doc_id", "n_shingles", F.explode(F.array("first", "second", "third")).alias("centre"))
             .where(F.col("doc_id") != F.col("centre.doc_id")))
    return pairs.select(
        F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"),
        F.least("n_shingles", "centre.n_shingles").alias("smaller"),
        F.greatest("n_shingles", "centre.n_shingles").alias("larger")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Candidates (a, b) whose whole shingle sets overlap by ``percent`` of their union."""
    pairs = cut_lineage(pairs.where(100 * F.col("smaller") >= percent * F.col("larger")).select("a", "b"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut_lineage(shingle_sets(join_small(docs.select("doc_id", "text"), nodes, "doc_id"), width)
                       .dropDuplicates(["doc_id"]))
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a"))
    shared = F.size(F.array_intersect("left", "right"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total"))
            .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    sets = [*left, *right]
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # A shingle of one set only is shared with none, unless that set is on both sides.
    often = count > 1
    number = np.cumsum(often) - 1
    keep = often[place]
    place, owner = number[place[keep]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared, width = np.zeros((len(left), len(right)), np.float32), 4096
    for begin in range(0, int(often.sum()), width):
        a, b = np.searchsorted(place, [begin, begin + width])
        held = np.zeros((len(sets), min(width, int(often.sum()) - begin)), np.float32)
        held[owner[a:b], place[a:b] - begin] = 1
        shared += held[:len(left)] @ held[len(left):].T
    return shared


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, group = table.column("doc_id").to_numpy(), table.column("class").to_numpy()
        sets = [np.asarray(s, np.int64) for s in table.column("shingles").to_pylist()]
        bands, size = np.array(table.column("bands").to_pylist()), np.array([len(s) for s in sets])
        block = table.column("block").to_numpy()
        a, b = (np.flatnonzero(block == table.column(side)[0].as_py()) for side in ("first", "second"))
        met = np.zeros((len(a), len(b)), bool)
        for band in range(bands.shape[1]):
            met |= bands[a, band][:, None] == bands[b, band]
        met &= group[a][:, None] != group[b]
        shared = shared_shingles([sets[i] for i in a], [sets[i] for i in b])
        links = met & (100 * shared >= percent * (size[a][:, None] + size[b] - shared))
        low = np.concatenate(lowest_linked(links, ids[a], ids[b]))
        nodes = np.concatenate([ids[a], ids[b]])
        return pa.table({"a": nodes[nodes != low], "b": low[nodes != low]})

    return run


def remaining_links(heads: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket that are in different ``classes`` (node, component).

    Documents that such buckets connect are dealt into as few blocks as hold them.  Two
    blocks are compared once if they meet in a bucket, however many buckets they share.
    """
    members = (heads.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("class"), F.posexplode("bands").alias("band", "key")))
    # Two members alone have been compared already.
    mixed = cut_lineage(members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("members"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("members > 2 and low < high").select("band", "key"))
    members = cut_lineage(join_small(members, mixed, ["band", "key"]))
    first = members.groupBy("band", "key").agg(F.min("doc_id").alias("b"))
    near = connected_components(members.join(first, ["band", "key"]).select(F.col("doc_id").alias("a"), "b"))
    near = cut_lineage(members.select("doc_id", "class", "n_shingles").distinct().join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                       .withColumn("group", F.coalesce("component", "doc_id")))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / BLOCK))
    blocks = cut_lineage(near.join(near.groupBy("group").agg(F.sum("n_shingles").alias("weight")), "group")
                         .select("doc_id", "class", F.xxhash64("group", part).alias("block")))
    places = members.join(blocks.select("doc_id", "block"), "doc_id").groupBy("band", "key", "block").agg(
        F.min("class").alias("low"), F.max("class").alias("high"))
    others = places.select("band", "key", F.col("block").alias("second"), F.col("low").alias("low_2"), F.col("high").alias("high_2"))
    meetings = (places.withColumnRenamed("block", "first").join(others, ["band", "key"])
                .where("first <= second and least(low, low_2) < greatest(high, high_2)").select("first", "second").distinct())
    sets = shingle_sets(join_small(docs.select("doc_id", "text"), blocks.select("doc_id"), "doc_id"), width).dropDuplicates(["doc_id"])
    held = sets.join(blocks, "doc_id").join(heads.select("doc_id", "bands").dropDuplicates(["doc_id"]), "doc_id")
    sides = meetings.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    return held.join(sides, "block").groupBy("first", "second").applyInArrow(_compare(percent), "a long, b long")


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a similarity of ``percent`` or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, itself included) and ``kept`` (whether it is that
    id).  A null, empty or blank text has no shingles and is linked with
    nothing.  A row without an id is its own class: ``component_id`` is NULL and
    ``kept`` true.  Rows that repeat an id are one document with one outcome.
    """
    signed = cut_lineage(signatures(docs, width))
    # Documents with equal sets are one node, under the smallest id; copies add no pairs.
    first = (signed.where("same is not null and doc_id is not null").groupBy("same")
             .agg(F.min("doc_id").alias("first_id")))
    heads = signed.join(first, (signed["doc_id"] == first["first_id"]) & (signed["same"] == first["same"]), "left_semi")
    found = connected_components(confirmed(star_candidates(heads), docs, width, percent))
    links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        remaining_links(heads, found, docs, width, percent))
    copies = (signed.where("same is not null").join(first, "same")
              .where(F.col("doc_id") != F.col("first_id")).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    classes = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    found = signed.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
    return found.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"))
