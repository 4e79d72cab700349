"""Training documents that contain passages of a benchmark, edited copies included.

Every run of ``SEED`` words of a benchmark item is a seed, and a copy keeps several of
them near each other even with every third word changed.  Where a document has enough
seeds of an item, its words around them are aligned with the item (Smith-Waterman) and
the alignment is scored against the item's length.  Common phrases are seeds too;
places that hold too few of the item's words to reach the score are passed over before
the alignment.
Documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import shingle_hashes, small_batches, texts_of, word_hashes

SEED = 2
SIMILARITY = 0.5
# Bytes of benchmark text searched in one scan; a larger benchmark takes several.
ITEM_BYTES = 16_000_000
_BITS = 22


@dataclass
class Items:
    """Words of benchmark items and the runs to look for."""

    ids: list
    words: list[np.ndarray]
    keys: np.ndarray      # sorted run hashes
    owner: np.ndarray     # item of each run
    place: np.ndarray     # its first word

    def __post_init__(self):
        self.present = np.zeros(1 << _BITS, bool)
        self.present[self.keys >> np.uint64(64 - _BITS)] = True

    def met(self, runs: np.ndarray) -> np.ndarray:
        """Positions of ``runs`` that are among the keys."""
        likely = np.flatnonzero(self.present[runs >> np.uint64(64 - _BITS)])
        at = np.searchsorted(self.keys, runs[likely])
        return likely[self.keys[np.minimum(at, len(self.keys) - 1)] == runs[likely]]


def read_items(items: pa.Table) -> Items:
    """Items with at least ``SEED`` words, with every run as a key."""
    ids, texts, keys, owner, place = [], [], [], [], []
    column = items.column("text").combine_chunks()
    words, offsets = word_hashes(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    for item, begin, end in zip(items.column("item_id").to_pylist(), offsets[:-1], offsets[1:]):
        runs = shingle_hashes(words[begin:end], SEED)
        if len(runs):
            keys.append(runs)
            owner.append(np.full(len(runs), len(ids)))
            place.append(np.arange(len(runs)))
            ids.append(item)
            texts.append(words[begin:end])
    if not ids:
        return Items([], [], np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))
    keys, owner, place = map(np.concatenate, (keys, owner, place))
    order = np.argsort(keys, kind="stable")
    return Items(ids, texts, keys[order], owner[order], place[order])


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """(score, end): best local alignment of ``item`` in ``words`` and where it ends.

    An equal word gives 1, another word or a gap costs one half; the score is
    divided by the item's length, so an exact copy has 1.
    """
    gap = 0.5
    slope = gap * np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - gap, 0)
        np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -gap), out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope
        at = int(np.argmax(row))
        if row[at] > best:
            best, end = float(row[at]), at
    return best / len(item), end


def matches(items: Items, words: np.ndarray, similarity: float) -> Iterator[tuple]:
    """(item id, similarity, end word) of each item found in one document."""
    runs = shingle_hashes(words, SEED)
    hits = items.met(runs)
    if not len(hits):
        return
    first, last = np.searchsorted(items.keys, runs[hits]), np.searchsorted(items.keys, runs[hits], "right")
    size = last - first
    seed = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    owner, begins = items.owner[seed], np.repeat(hits, size) - items.place[seed]
    for item, count in zip(*np.unique(owner, return_counts=True)):
        text = items.words[item]
        # Even with every third word changed, a third of the item's runs are left.
        least = max(1, len(text) // 6)
        if count < least:
            continue
        starts = np.sort(begins[owner == item])
        # Seeds further apart than the item belong to different copies of it.
        groups = np.split(starts, np.flatnonzero(np.diff(starts) > len(text)) + 1)
        found = []
        for group in groups:
            if len(group) < least:
                continue
            low = max(0, int(group[0]) - len(text) // 2)
            near = words[low:int(group[-1]) + len(text) * 3 // 2 + 1]
            # No alignment scores more than the share of the item's words that are there.
            if np.isin(text, near).mean() >= similarity:
                score, end = align(text, near)
                found.append((score, low + end))
        score, end = max(found, default=(-1.0, 0))
        if score >= similarity:
            yield items.ids[item], score, end


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, end_word): benchmark items found in each document.

    ``benchmark`` has ``item_id`` and ``text``.  Items of fewer than two words
    and null or empty texts match nothing.  Repeated documents are searched one
    by one, a null id is passed on, and an empty table on either side gives none.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, similarity double, end_word long"
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // ITEM_BYTES) + 1
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = read_items(part.toArrow())
        if items.ids:
            found = found.unionByName(_search(docs, items, similarity, schema))
    return found


def _search(docs: DataFrame, items: Items, similarity: float, schema: str) -> DataFrame:
    spark = docs.sparkSession
    every = spark.sparkContext.broadcast(items)

    def search(batches):
        for batch in small_batches(batches, "text"):
            words, offsets = word_hashes(batch.column("text"))
            rows = [(doc, *match) for doc, begin, end in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:])
                    for match in matches(every.value, words[begin:end], similarity)]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([*c], kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                ["doc_id", "item_id", "similarity", "end_word"])

    return texts_of(docs, "doc_id", "text").mapInArrow(search, schema)
