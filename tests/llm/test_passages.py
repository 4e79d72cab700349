"""Suffix arrays and removal of repeated passages, against plain versions on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import passages, suffixes
from tests.llm.test_text_operators import prose, table


@pytest.mark.parametrize("few_letters", [0, suffixes.FEW_LETTERS])
def test_suffix_arrays_and_common_prefixes_match_sorting(monkeypatch, few_letters):
    monkeypatch.setattr(suffixes, "FEW_LETTERS", few_letters)
    chosen = np.random.default_rng(3)
    for case in range(300):
        text = np.append(chosen.integers(1, 2 + case % 4, chosen.integers(0, 60)), 0)
        letters = text.tolist()
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])
        shared = suffixes.common_prefixes(text, order)
        for before, start in zip(order, order[1:]):
            size = next(k for k in range(len(letters)) if letters[before + k] != letters[start + k])
            assert shared[start] == size


def plain_removal(texts: list[str | None]) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Counts every run of 200 bytes and drops the bytes of those found twice."""
    data, size = [(text or "").encode() for text in texts], passages.WINDOW
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    results = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i + 1:i + size + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        results.append((bytes(b for b, g in zip(d, gone[1:]) if not g), runs))
    return results


def odd_texts() -> list[str | None]:
    """Made-up texts with shared passages, repeats within a text, and copies with changes."""
    shared, chosen = prose(1, 60), random.Random(2)
    texts = [f"{prose(10 + i, 30)} {shared[i:]} {prose(40 + i, 25)}" for i in range(12)]
    texts += [shared, shared, shared[:200], shared[:199], "", None, "é" * 150, "a" * 201, "ab" * 400, "one line\n" * 60, "b" * 200]
    texts += [f"{prose(80, 50)} {prose(81, 5)} {prose(80, 50)}"]
    long = "é" + "é ü".join(prose(90, 120).split(" "))
    for _ in range(20):
        at = chosen.randrange(len(long))
        texts.append(long[:at] + "#" + long[at + 1:])
    return texts


def test_repeated_passages_match_a_count_of_all_windows(spark, monkeypatch):
    texts = odd_texts()
    expected = plain_removal(texts + ["without id"])
    # Small arrays make buckets too large for one task, which are cut again.
    for array_bytes in (passages.ARRAY_BYTES, 2000):
        monkeypatch.setattr(passages.repeated_spans, "__defaults__", (passages.GRAMS, array_bytes))
        rows = passages.remove_repeats(table(spark, texts)).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            kept, runs = expected[len(texts) if row.doc_id is None else row.doc_id]
            assert (bytes(row.kept), [tuple(run) for run in row.removed]) == (kept, runs)
            assert row.n_bytes == len(kept) + sum(end - begin for begin, end in runs)


def test_long_texts_are_cut_in_stretches(monkeypatch):
    data = np.frombuffer(("x" * 500 + prose(5, 200)).encode(), np.uint8)
    for gram in passages.GRAMS:
        keys, piece, start, size, _ = passages.pieces_of(data, gram)
        assert start[0] == 0 and start[-1] + size[-1] == len(data)
        assert (start[1:] + passages.WINDOW - 1 == start[:-1] + size[:-1]).all()
    assert passages.repeated_in([b"a" * 230, b"b" * 199]) == [(0, 0, 230)]


def test_copied_rows_lose_all_and_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "y" + prose(1, 50)), (1, "y" + prose(1, 50)), (1, prose(2, 50))], "doc_id long, text string")
    assert sorted(len(r.kept) > 0 for r in passages.remove_repeats(docs).collect()) == [False, False, True]
    assert passages.remove_repeats(docs.where(F.lit(False))).count() == 0
