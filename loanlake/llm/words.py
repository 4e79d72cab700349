"""Hashing of words and shingles over whole Arrow columns of text.

A word is a run of characters other than space and tab to carriage return,
with A-Z lower-cased.  Hashing is done for all words of a column at once with
numpy, so a task handles text at the speed of a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
# Bytes of text that Spark hands to a Python worker at a time.
BATCH_BYTES = 4_000_000
# Bytes hashed at a time; bounds the memory of the running sums below.
_BLOCK = 500_000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal parts of them look random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_ANY_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
# Words ignore the case of A-Z.
_BYTE = _ANY_BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]


def _powers(step: int, size: int) -> np.ndarray:
    out = np.full(size, step, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_STEP, _BLOCK + 1), _powers(_STEP_INVERSE, _BLOCK + 1)


class RunHashes:
    """Hashes of runs of bytes anywhere in ``data`` (at most 500,000 bytes); equal runs have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_ANY_BYTE[data] * _UP[:len(data)], out=self.sums[1:])

    def runs(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` bytes, by its start."""
        return (self.sums[size:] - self.sums[:-size]) * _DOWN[:len(self.sums) - size]

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each run from ``start`` up to ``end``."""
        return mix((self.sums[end] - self.sums[start]) * _DOWN[start])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a column of text or bytes; a null counts as empty."""
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = pc.fill_null(texts, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the words of text i are ``hashes[offsets[i]:offsets[i + 1]]``."""
    data, offsets = text_buffer(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins = ~space
    begins[1:] &= space[:-1]
    begins[first] = ~space[first]
    starts = np.flatnonzero(begins)
    space[first] = True
    breaks = np.append(np.flatnonzero(space), len(data))
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        base, size = starts[at], ends[to - 1] - starts[at]
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_STEP, size + 1), _powers(_STEP_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[base:base + size]] * up[:size], out=sums[1:])
        begin = starts[at:to] - base
        hashes[at:to] = (sums[ends[at:to] - base] - sums[begin]) * down[begin]
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; run i starts at word i."""
    size = max(len(words) - width + 1, 0)
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + words[k:k + size]
    return mix(total)


def texts_of(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` cut to some columns, to be handed to Python in batches of a few megabytes.

    Spark's default is thousands of rows a batch however long their texts are.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.select(*columns)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text or a single row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
