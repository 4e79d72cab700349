"""Alignment of two tokenizers against a plain version, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from loanlake.llm import token_alignment as ta
from tests.llm.test_text_operators import prose, table

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_tokens(texts):
    """(a, b) of each text as (id, begin, end) lists; empty where a tokenizer alters the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    spelled = {letter: byte for byte, letter in enumerate(ta_letters())}
    for text in texts:
        data = b" " + (text or "").encode()
        sides = []
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, two.encode(text or "")
        names = [bytes(spelled[c] for c in one.id_to_token(i)) for i in a], [
            bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [two.id_to_piece(i)]]
        for ids, parts in zip((a, b), names):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            sides.append([(i, e - len(p), e) for i, p, e in zip(ids, parts, ends)])
        yield sides if text and all(b"".join(parts) == data for parts in names) else ([], [])


def ta_letters():
    from loanlake.llm.bpe import byte_characters
    return byte_characters()


def plain(texts):
    """Expected rows, from every pair of tokens whose bytes overlap."""
    tokens = list(plain_tokens(texts))
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in tokens]
    docs = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for (a, b), found in zip(tokens, links):
        groups, ends, begin = [], sorted({t[2] for t in a} & {t[2] for t in b}), 0
        for end in ends:
            groups.append("|".join(",".join(str(t[0]) for t in side if begin < t[2] <= end) for side in (a, b)))
            begin = end
        yield (len(a), len(b), len(groups), len(found), sum(docs[p] == best[p[0]] for p in found), sum(docs[p] for p in found), ";".join(groups))


TEXTS = [prose(i, 20) for i in range(6)] + [
    "", None, " ", "  two  spaces\tand\nlines\n\n", "naïve café — 東京 🙂 \x00 end", "<|endoftext|> <s> </s>", "has ▁ inside", prose(3, 20),
    "x" * 700, "   lead and trail  ", prose(9, 300), "don't 12345 'll"]


@pytest.mark.parametrize(("size", "pairs"), [(ta.RANGE, ta.PAIRS), (64, 200)])
def test_links_and_groups_match_a_plain_version(spark, size, pairs):
    rows = ta.linked_tokens(table(spark, TEXTS), RANKS, PIECES, size, pairs).collect()
    expected = list(plain([*TEXTS, "without id"]))
    assert len(rows) == len(expected)
    for row in rows:
        assert tuple(row)[1:] == expected[len(TEXTS) if row.doc_id is None else row.doc_id]


def test_fragments_compose_in_any_grouping():
    with open(PIECES, "rb") as file:
        tokenizers = ta.Tokenizers(ta.read_ranks(RANKS), file.read())
    for text in TEXTS:
        for parts in tokenizers.fragments([text or ""], 7):
            if len(parts) > 2:
                left = reduce(ta.compose, parts)
                right = reduce(lambda later, earlier: ta.compose(earlier, later), reversed(parts))
                for name in ta._LISTS:
                    assert getattr(left, name).tolist() == getattr(right, name).tolist()


def test_an_empty_table_gives_no_rows(spark):
    assert ta.linked_tokens(table(spark, []).where("false"), RANKS, PIECES).count() == 0
