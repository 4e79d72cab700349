"""Removal of passages that a corpus holds more than once, wherever they stand.

A passage is a run of ``WINDOW`` bytes that also starts anywhere else.  Every such
run belongs to the bucket of the smallest hash among the short runs (*grams*) inside
it, so equal passages meet in one bucket wherever they stand, and neighbouring ones
mostly share theirs: a text is cut into pieces, one per change of bucket.  Equal
pieces are one with a count.  Buckets with different pieces are sorted into suffix
arrays, in which passages found twice are neighbours.  A bucket too large for one
task is cut again by longer grams, down to single passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.suffixes import common_prefixes, suffix_array
from loanlake.llm.words import RunHashes, small_batches, text_buffer, texts_of
from loanlake.session import cut_lineage

WINDOW = 200
#: Length of the grams that choose a passage's bucket, and of those that cut buckets again.
GRAMS = (73, 137, 169, 185, 193, 200)
#: Bytes of pieces that are sorted together.
ARRAY_BYTES = 1_000_000
# Passages of a text that are cut at a time; bounds a piece's length.
_STRETCH = 200_000
_PIECES = "key long, piece long, id long, mark long, start int, size int, again boolean"


def pieces_of(data: np.ndarray, gram: int) -> tuple[np.ndarray, ...]:
    """(key, piece, start, size, again) of the pieces that ``data`` is cut into.

    Each run of ``WINDOW`` bytes lies in exactly one piece.  ``piece`` is the content's
    hash; ``again`` tells that a piece may hold a passage twice.
    """
    hashes, width = RunHashes(data), WINDOW - gram + 1
    grams = hashes.runs(gram)
    # The lower bits hold the place, so the smallest value also tells where it is.
    low = (grams >> np.uint64(20) << np.uint64(20)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    place = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
    keys = grams[place]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    last = np.append(start[1:], len(keys)) - 1
    end = last + WINDOW
    return keys[start], hashes.between(start, end), start, end - start, place[start] != place[last]


def cut(texts: DataFrame, gram: int) -> DataFrame:
    """Pieces of every text: takes (id, mark, text), where the first two name a text."""
    def run(batches):
        for batch in small_batches(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            found = []
            for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                for at in range(begin, end - WINDOW + 1, _STRETCH):
                    key, piece, start, size, again = pieces_of(data[at:min(end, at + _STRETCH + WINDOW - 1)], gram)
                    found.append((key, piece, np.full(len(key), row), start + (at - begin), size, again))
            if found:
                key, piece, row, start, size, again = map(np.concatenate, zip(*found))
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), batch.column("id").take(row), batch.column("mark").take(row),
                     pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(again)],
                    [name.split()[0] for name in _PIECES.split(", ")])

    return texts_of(texts, "id", "mark", "text").mapInArrow(run, _PIECES)


def repeated_in(pieces: list[bytes]) -> list[tuple[int, int, int]]:
    """(piece, begin, end) of each stretch of passages that the pieces hold more than once."""
    parts, owner = [], np.repeat(np.arange(len(pieces)), [len(piece) + 1 for piece in pieces])
    begin = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
    for piece in pieces:
        parts += [np.frombuffer(piece, np.uint8).astype(np.int16) + 2, np.ones(1, np.int16)]
    text = np.append(np.concatenate(parts), np.int16(0)).astype(np.int64)
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    again = shared >= WINDOW
    # The earlier of two neighbours in the order is found twice as well.
    again[order[:-1]] |= shared[order[1:]] >= WINDOW
    again = again[:-1] & (begin[owner + 1] - 1 - np.arange(len(owner)) >= WINDOW)
    starts = np.flatnonzero(again)
    first = np.append(True, np.diff(starts) > 1)[:len(starts)]
    last = np.append(first[1:], True)[:len(starts)]
    piece = owner[starts[first]]
    return list(zip(piece.tolist(), (starts[first] - begin[piece]).tolist(), (starts[last] - begin[piece] + WINDOW).tolist()))


def _sorted(table: pa.Table) -> pa.Table:
    found = repeated_in([piece.as_py() for piece in table.column("text")])
    row, begin, end = zip(*found) if found else ((), (), ())
    row = pa.array(row, pa.int64())
    return pa.table({"key": table.column("key").take(row), "piece": table.column("piece").take(row),
                     "begin": pa.array(begin, pa.int32()), "end": pa.array(end, pa.int32())})


def repeated_spans(texts: DataFrame, grams: tuple[int, ...] = GRAMS, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """(id, mark, begin, end): spans covered by passages that ``texts`` hold more than once.

    Spans are in bytes and may overlap.  ``id`` and ``mark`` name a text (id, mark,
    text); texts of one name are taken as copies.
    """
    pieces = cut(texts, grams[0])
    met = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    pieces = cut_lineage(pieces.join(met.select("key"), "key", "left_semi"))
    distinct = pieces.groupBy("key", "piece").agg(
        F.count(F.lit(1)).alias("n"), F.max("again").alias("again"), F.min(F.struct("id", "mark", "start", "size")).alias("at"))
    distinct = cut_lineage(distinct)
    found = distinct.where("n > 1").select("key", "piece", F.lit(0).alias("begin"), F.col("at.size").alias("end"))
    buckets = distinct.groupBy("key").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("again").alias("again"), F.sum("at.size").alias("bytes")).where("kinds > 1 or again")
    buckets = cut_lineage(buckets)
    total, largest = buckets.agg(F.sum("bytes"), F.max("bytes")).first()
    if total:
        content = _content(distinct.join(buckets.select("key", "bytes"), "key"), texts)
        further = len(grams) > 1 and largest > array_bytes
        if further:
            content = cut_lineage(content)
        arrays = F.pmod(F.xxhash64("key"), F.lit(total // array_bytes + 1))
        small = content.where(F.col("bytes") <= array_bytes) if further else content
        found = found.unionByName(small.groupBy(arrays.alias("array")).applyInArrow(
            lambda table: _sorted(table), "key long, piece long, begin int, end int"))
        if further:
            large = content.where(F.col("bytes") > array_bytes).select(F.col("key").alias("id"), F.col("piece").alias("mark"), "text")
            found = found.unionByName(repeated_spans(large, grams[1:], array_bytes).select(
                F.col("id").alias("key"), F.col("mark").alias("piece"), "begin", "end"))
    return pieces.join(cut_lineage(found), ["key", "piece"]).select(
        "id", "mark", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))


def _content(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, piece, bytes, text): content of each piece, cut from the text where it was first found."""
    wanted = cut_lineage(pieces.groupBy("at.id", "at.mark").agg(
        F.collect_list(F.struct("key", "piece", "bytes", "at.start", "at.size")).alias("wanted")))
    text = F.col("text").cast("binary")
    parts = F.transform("wanted", lambda p: F.struct(
        p["key"].alias("key"), p["piece"].alias("piece"), p["bytes"].alias("bytes"), F.substring(text, p["start"] + 1, p["size"]).alias("text")))
    named = wanted.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "wanted")
    held = texts.select("id", "mark", "text").join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
    return held.select(F.explode(parts).alias("part")).select("part.*").dropDuplicates(["key", "piece"])


def _remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What each text keeps, and its removed runs."""
    kept, removed = [], []
    for text, found in zip(texts, spans):
        data, at, parts, runs = text.as_py() or b"", 0, [], []
        for span in sorted((s["begin"], s["end"]) for s in found.as_py() or ()):
            if runs and span[0] <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], span[1])
            else:
                runs.append([*span])
        for begin, end in runs:
            parts.append(data[at:begin])
            at = end
        kept.append(b"".join([*parts, data[at:]]))
        removed.append([{"begin": begin, "end": end} for begin, end in runs])
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))], ["kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): every text without its repeated passages.

    Texts are compared as UTF-8 bytes.  ``removed`` lists the runs (begin, end) of bytes
    covered by passages of ``WINDOW`` bytes that start anywhere else in ``docs``, the
    same text included; ``kept`` joins the rest and may cut a character.  A null text
    counts as empty, and shorter texts are kept whole.  Rows that repeat id and text
    are copies of each other, so longer ones lose all; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    spans = cut_lineage(repeated_spans(texts).groupBy("id", "mark").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans")).select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "spans"))
    marked = texts.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    data: Column = F.col("text").cast("binary")
    untouched = F.struct(data.alias("kept"), F.array().cast("array<struct<begin:int,end:int>>").alias("removed"))
    result = F.when(F.col("spans").isNull(), untouched).otherwise(
        F.arrow_udf(_remaining, "struct<kept:binary,removed:array<struct<begin:int,end:int>>>")(data, "spans"))
    return marked.select(F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), result.alias("r")).select(
        "doc_id", "n_bytes", "r.kept", "r.removed")
