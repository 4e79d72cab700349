"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by a split pattern, a piece's UTF-8 bytes are written
as printable characters (one per byte), and the `tokenizers` library merges
them.  Pieces repeat a lot, so each task encodes a piece once and looks it up
afterwards.  Decoding concatenates the bytes behind the ids; a character may be
split over several tokens, so bytes become text only when a document is whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlake.llm.words import small_batches, texts_of

GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces remembered by a task before it starts anew; bounds memory, not results.
_REMEMBERED = 200_000


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank per line (about 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def token_bytes(ranks: bytes) -> list[bytes]:
    """Bytes of each token, by id."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        table[int(rank)] = base64.b64decode(token)
    return table


def byte_characters() -> str:
    """The printable character that stands for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(spare)) for byte in range(256))


class PieceEncoder:
    """Token ids of pieces of text, by merges in the order of the ranks."""

    def __init__(self, ranks: bytes, pattern: str = GPT2_PATTERN):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.letters = {byte: letter for byte, letter in enumerate(byte_characters())}
        table = token_bytes(ranks)
        self.lengths = np.array([len(token) for token in table])
        names = [token.decode("latin-1").translate(self.letters) for token in table]
        vocabulary = {name: rank for rank, name in enumerate(names) if name}
        # Any two neighbours that form a token may merge, whichever way it is cut.
        merges = [(name[:cut], name[cut:]) for name in names for cut in range(1, len(name))
                  if name[:cut] in vocabulary and name[cut:] in vocabulary]
        self.tokenizer = Tokenizer(BPE(vocabulary, merges))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not met before."""
        new = [piece for piece in pieces if piece not in self.known]
        for at in range(0, len(new), 1000):
            group = new[at:at + 1000]
            spelled = [piece.encode().decode("latin-1").translate(self.letters) for piece in group]
            coded, = self.tokenizer.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, np.int32)
            # Tokens never cross pieces, so a piece ends with the token that completes its bytes.
            done = np.cumsum([len(piece.encode()) for piece in group])
            ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), done) + 1)
            ids, begin = ids.tobytes(), 0
            for piece, end in zip(group, ends.tolist()):
                self.known[piece] = ids[begin:end]
                begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers in bytes."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        cut = [self.split(text) for text in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> PieceEncoder:
    return PieceEncoder(ranks, pattern)


@lru_cache(maxsize=2)
def _table(ranks: bytes) -> tuple[list[bytes], np.ndarray]:
    table = token_bytes(ranks)
    return table, np.array([len(token) for token in table])


def _lists(parts: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(part) // 4 for part in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def token_starts(text: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Index of the character that holds each token's first byte."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    begins = np.cumsum(lengths[ids]) - lengths[ids]
    return character[begins].astype(np.int32)


def encode(docs: DataFrame, ranks_path: str, offsets: bool = True, pattern: str = GPT2_PATTERN, decoded: bool = False) -> DataFrame:
    """(doc_id, ids, starts, decoded): token ids of every whole text, without special tokens.

    ``starts`` has the character at which each token begins; tokens that split a
    character share it.  It is left out when ``offsets`` is false.  ``decoded`` has the
    bytes behind the ids, if asked for: a check of the round trip in the same Python
    step.  A null or empty text has no tokens.  Row by row: repeated rows and null ids
    pass through.
    """
    spark = docs.sparkSession
    schema = {"doc_id": "long", "ids": "array<int>"} | ({"starts": "array<int>"} if offsets else {}) | (
        {"decoded": "binary"} if decoded else {})
    names = [*schema]
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        encoder, (table, lengths) = _encoder(shared.value, pattern), _table(shared.value)
        for batch in small_batches(batches, "text", 2_000_000):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            coded = encoder.encode(texts)
            columns = [batch.column("doc_id"), _lists(coded)]
            if offsets:
                columns.append(_lists([token_starts(text, np.frombuffer(ids, np.int32), lengths).tobytes() if ids else b""
                                       for text, ids in zip(texts, coded)]))
            if decoded:
                columns.append(_decoded(columns[1], table))
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts_of(docs, "doc_id", "text").mapInArrow(run, ", ".join(map(" ".join, schema.items())))


def _decoded(ids: pa.Array, table: list[bytes]) -> pa.Array:
    return pa.array((b"".join(map(table.__getitem__, own.as_py() or ())) for own in ids), pa.binary())


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (binary): the bytes behind ``ids``; a null list has none."""
    from pyspark.sql.types import BinaryType, StructType

    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        table, _ = _table(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(part.column("ids"), table)], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields]).add("decoded", BinaryType()))
