"""How two tokenizers cut the same text: groups of tokens that cover equal bytes.

A text's tokens are aligned by byte ranges.  A range alone gives a *fragment*: an open
start, closed groups, and an open end, since its neighbours decide how the outer ones
go on.  Fragments compose in any grouping, so those of a very long text are joined in
a tree over Spark tasks.  Two tokens are linked if their bytes overlap; links that
most documents share tell which token of one vocabulary stands for one of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.bpe import GPT2_PATTERN, read_ranks, token_bytes
from loanlake.llm.words import small_batches, text_buffer, texts_of
from loanlake.session import new_run_dir

#: Bytes of text in a fragment, and fragments joined by one task.
RANGE, BRANCHES = 65_536, 8
#: Linked pairs of ids that are looked up in one scan of the tokens; more take several scans.
PAIRS = 4_000_000
_EMPTY = np.zeros(0, np.int32)


class Fragment(NamedTuple):
    """Tokens ``a`` and ``b`` of a byte range.  Without a common end, all are in the open start."""

    closed: bool                 # whether some end is common, so that the groups lie between two borders
    start_a: np.ndarray = _EMPTY
    start_b: np.ndarray = _EMPTY
    a: np.ndarray = _EMPTY
    b: np.ndarray = _EMPTY
    size_a: np.ndarray = _EMPTY  # tokens of each group
    size_b: np.ndarray = _EMPTY
    end_a: np.ndarray = _EMPTY
    end_b: np.ndarray = _EMPTY


_LISTS = [*Fragment._fields[1:]]
_FRAGMENTS = "row long, doc_id long, part int, parts int, closed boolean, " + ", ".join(f"{name} binary" for name in _LISTS)


def fragment(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """Align tokens of one byte range by the bytes at which they end."""
    at_b = np.searchsorted(ends_b, ends_a)
    common = np.append(ends_b, -1)[at_b] == ends_a
    if not common.any():
        return Fragment(False, a, b)
    after_a, after_b = np.flatnonzero(common) + 1, at_b[common] + 1
    return Fragment(
        True, a[:after_a[0]], b[:after_b[0]], a[after_a[0]:after_a[-1]], b[after_b[0]:after_b[-1]],
        np.diff(after_a).astype(np.int32), np.diff(after_b).astype(np.int32), a[after_a[-1]:], b[after_b[-1]:])


def compose(left: Fragment, right: Fragment) -> Fragment:
    """Fragment of two neighbouring ranges; associative."""
    join = lambda *parts: np.concatenate(parts).astype(np.int32)
    if not left.closed:
        return Fragment(right.closed, join(left.start_a, right.start_a), join(left.start_b, right.start_b),
                        *(getattr(right, name) for name in _LISTS[2:]))
    if not right.closed:
        return Fragment(True, *(getattr(left, name) for name in _LISTS[:-2]),
                        join(left.end_a, right.start_a), join(left.end_b, right.start_b))
    # What was open on both sides of the border is one group.
    between_a, between_b = join(left.end_a, right.start_a), join(left.end_b, right.start_b)
    return Fragment(True, left.start_a, left.start_b, join(left.a, between_a, right.a), join(left.b, between_b, right.b),
                    join(left.size_a, [len(between_a)], right.size_a), join(left.size_b, [len(between_b)], right.size_b),
                    right.end_a, right.end_b)


def whole(text: Fragment) -> Fragment:
    """A whole text starts and ends with a border, so its open start is a group."""
    border = Fragment(True)
    return compose(border, text) if text.closed else Fragment(True)


class Tokenizers:
    """A byte-level BPE given by its ranks, and a sentencepiece model; both read a text after a space."""

    def __init__(self, ranks: bytes, pieces: bytes, pattern: str = GPT2_PATTERN):
        import sentencepiece
        import tiktoken

        self.bytes_a = token_bytes(ranks)
        self.a = tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={token: rank for rank, token in enumerate(self.bytes_a) if token})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [self._piece(token) for token in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(token) for token in table]) for table in (self.bytes_a, self.bytes_b))

    def _piece(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(token) else piece.replace("▁", " ").encode()

    def fragments(self, texts: list[str], size: int) -> Iterator[list[Fragment]]:
        """Fragments of each text; none if it is empty or a tokenizer changes its bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            data = b" " + text.encode()
            # Ranks cover every byte, so these tokens always spell the text.
            a, b = np.array(self.a.encode_ordinary(" " + text), np.int32), np.array(b, np.int32)
            ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
            if not text or ends_b[-1] != len(data) or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != data:
                yield []
                continue
            # A token belongs to the range of its last byte, so common ends never fall apart.
            cuts = np.arange(0, len(data) + size, size)
            at_a, at_b = np.searchsorted(ends_a, cuts, "right"), np.searchsorted(ends_b, cuts, "right")
            yield [fragment(a[i:j], b[k:m], ends_a[i:j], ends_b[k:m]) for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:])]


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(ranks, pieces)


def _batch(rows: list[tuple], parts: list[Fragment]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _FRAGMENTS.split(", ")]
    keys = [pa.array([*column], kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
    return pa.RecordBatch.from_arrays([*keys, pa.array([p.closed for p in parts]), *(pa.array([getattr(p, name).tobytes() for p in parts], pa.binary()) for name in _LISTS)], names)


def _fragments(table: pa.Table | pa.RecordBatch) -> list[Fragment]:
    columns = [table.column("closed").to_pylist()]
    for name in _LISTS:
        columns.append([np.frombuffer(ids, np.int32) for ids in table.column(name).to_pylist()])
    return [Fragment(*values) for values in zip(*columns)]


def align(docs: DataFrame, ranks: bytes, pieces: bytes, size: int = RANGE) -> DataFrame:
    """(row, doc_id, a, b, size_a, size_b): the groups of every row's whole text, as 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))

    def run(batches):
        from pyspark import TaskContext
        tokenizers, row = _tokenizers(*shared.value), TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, "text", 1_000_000):
            keys, found = [], []
            for doc_id, parts in zip(batch.column("doc_id").to_pylist(),
                                     tokenizers.fragments([text or "" for text in batch.column("text").to_pylist()], size)):
                parts = parts if len(parts) > 1 else [whole(parts[0]) if parts else Fragment(True)]
                keys += [(row, doc_id, part, len(parts)) for part in range(len(parts))]
                found += parts
                row += 1
            yield _batch(keys, found)

    def join(table: pa.Table) -> pa.Table:
        keys = list(zip(*(table.column(name).to_pylist() for name in ("row", "doc_id", "part", "parts"))))
        order = sorted(range(len(keys)), key=lambda i: keys[i][2])
        found, every = _fragments(table), -(-keys[0][3] // BRANCHES)
        joined = reduce(compose, (found[i] for i in order))
        return pa.Table.from_batches([_batch([(*keys[0][:2], keys[0][2] // BRANCHES, every)], [joined if every > 1 else whole(joined)])])

    written = _written(texts_of(docs, "doc_id", "text").mapInArrow(run, _FRAGMENTS))
    done, open_ = written.where("parts = 1"), written.where("parts > 1")
    longest = written.agg(F.max("parts")).first()[0] or 1
    while longest > 1:
        open_ = open_.groupBy("row", F.floor(F.col("part") / BRANCHES).alias("_branch")).applyInArrow(lambda table: join(table), _FRAGMENTS)
        longest = -(-longest // BRANCHES)
        if longest > 1:
            open_ = _written(open_)
        done, open_ = done.unionByName(open_.where("parts = 1")), open_.where("parts > 1")
    return done.select("row", "doc_id", "a", "b", "size_a", "size_b")


def _numbers(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a column of all rows, end to end, and where each row's begin."""
    data, offsets = text_buffer(batch.column(name))
    return data[offsets[0]:offsets[-1]].view(np.int32), (offsets - offsets[0]) // 4


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table."""
    path = new_run_dir(rows.sparkSession, "token_alignment")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


class _Links(NamedTuple):
    """Overlapping tokens of a batch of texts; text i has those from ``text[i]`` to ``text[i + 1]``."""

    pairs: np.ndarray  # a's id times the number of b's ids, plus b's id
    text: np.ndarray


def _links(batch: pa.RecordBatch, size_a: np.ndarray, size_b: np.ndarray) -> _Links:
    # Both sides cover the same bytes of every text, so all texts can be laid end to end.
    (a, rows), (b, _) = _numbers(batch, "a"), _numbers(batch, "b")
    ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    border = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
    border[0, ends_a], border[1, ends_b] = True, True
    ends = np.flatnonzero(border[0] | border[1])
    # A token covers the bytes up to its end: the number of ends before them tells which it is.
    at_a, at_b = (np.cumsum(side[ends]) - side[ends] for side in border)
    return _Links(a[at_a].astype(np.int64) * len(size_b) + b[at_b], np.searchsorted(ends, np.append(0, ends_a)[rows], "right"))


def _count_pairs(aligned: DataFrame, sizes) -> DataFrame:
    """(pair, docs): in how many rows each pair of ids is linked."""
    def run(batches):
        for batch in _few_tokens(batches):
            links = _links(batch, *sizes.value)
            if len(links.pairs):
                most = int(links.pairs.max()) + 1
                found = np.sort(np.repeat(np.arange(batch.num_rows), np.diff(links.text)) * most + links.pairs)
                pairs, count = np.unique(found[np.append(True, found[1:] != found[:-1])] % most, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(count)], ["pair", "docs"])

    return texts_of(aligned, "a", "b").mapInArrow(run, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _few_tokens(batches: Iterable[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` tokens or a single row."""
    for batch in batches:
        total, at = _numbers(batch, "a")[1], 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def group_texts(batch: pa.RecordBatch, names: Callable[[int], str]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: the ids of both sides, group by group."""
    (a, rows_a), (b, rows_b), (size_a, _), (size_b, _) = (_numbers(batch, name) for name in ("a", "b", "size_a", "size_b"))
    last_a, last_b = np.cumsum(size_a), np.cumsum(size_b)
    codes = np.empty(len(a) + len(b), np.int64)
    # Each side's tokens move by what the other side has before them.
    place_a = np.arange(len(a)) + np.repeat(last_b - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(last_a, size_b)
    codes[place_a], codes[place_b] = 3 * a, 3 * b
    codes[last_a + last_b - size_b - 1] += 1
    codes[last_a + last_b - 1] += 2
    written = list(map(names, codes.tolist()))
    ends = (rows_a + rows_b).tolist()
    return ["".join(written[i:j])[:-1] for i, j in zip(ends, ends[1:])]


def linked_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, size: int = RANGE, pairs_at_once: int = PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every whole text.

    Returns per row ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping pairs), ``n_best`` (links whose ids are linked in as many documents as
    any pair with that id of the first tokenizer), ``count_sum`` (documents that hold
    each link's ids linked, summed) and ``groups`` (see ``group_texts``).  A null or empty
    text, or one that a tokenizer alters, has no tokens and an empty ``groups``.  Repeated
    rows count each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(pieces_path, "rb") as file:
        models = read_ranks(ranks_path), file.read()
    tokenizers = Tokenizers(*models)
    sizes = spark.sparkContext.broadcast((tokenizers.size_a, tokenizers.size_b))
    aligned = align(docs, *models, size)
    counted = _written(_count_pairs(aligned, sizes))
    blocks = counted.count() // pairs_at_once + 1
    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        found = counted.where(F.pmod(F.floor(F.col("pair") / len(tokenizers.size_b)), F.lit(blocks)) == block).orderBy("pair").toArrow()
        pairs, count = (found.column(name).to_numpy() for name in ("pair", "docs"))
        best = np.zeros(len(tokenizers.size_a), np.int64)
        np.maximum.at(best, pairs // len(tokenizers.size_b), count)
        table = spark.sparkContext.broadcast((pairs, count, count == best[pairs // len(tokenizers.size_b)]))
        result = _scored(result, sizes, table, block == blocks - 1)
        if block < blocks - 1:
            result = _written(result)
    return result


def _scored(aligned: DataFrame, sizes, table, last: bool) -> DataFrame:
    """Add what the pairs of ``table`` give to ``n_best`` and ``count_sum``; the last time, finish the rows."""
    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string" if last
              else "row long, doc_id long, a binary, b binary, size_a binary, size_b binary, n_best long, count_sum long")

    def run(batches):
        pairs, count, is_best = table.value
        most = max(map(len, sizes.value))
        names = [f"{token}{mark}" for token in range(most) for mark in ",|;"].__getitem__ if last else None
        for batch in _few_tokens(batches):
            links = _links(batch, *sizes.value)
            at = np.minimum(np.searchsorted(pairs, links.pairs), max(len(pairs) - 1, 0))
            known = pairs[at] == links.pairs if len(pairs) else np.zeros(len(at), bool)
            sums = {}
            for name, values in (("n_best", is_best), ("count_sum", count)):
                total = np.append(0, np.cumsum(np.where(known, values[at], 0) if len(pairs) else np.zeros(len(at), np.int64)))
                sums[name] = pa.array(batch.column(name).to_numpy() + total[links.text[1:]] - total[links.text[:-1]])
            lengths = lambda name: pa.array(np.diff(_numbers(batch, name)[1]))
            if last:
                columns = {"doc_id": batch.column("doc_id"), "n_a": lengths("a"), "n_b": lengths("b"), "n_groups": lengths("size_a"),
                           "n_links": pa.array(np.diff(links.text)), **sums, "groups": pa.array(group_texts(batch, names), pa.string())}
            else:
                columns = {name: batch.column(name) for name in ("row", "doc_id", "a", "b", "size_a", "size_b")} | sums
            yield pa.RecordBatch.from_pydict(columns)

    return texts_of(aligned, *aligned.columns).mapInArrow(run, schema)
