"""Scoring texts with a Katz backoff language model learnt from the corpus.

A word is predicted from the word before it by the Good-Turing discounted count of
the pair.  Where the pair was never seen, the mass that the discounts free is
shared out by the words' own probabilities, so that the probabilities after every
word sum to one; there the mass freed by words seen rarely is that of a word never
seen.  A text starts and ends with the same mark.

All pairs are counted, whatever the corpus holds.  Every word of every text is sent
once to the other occurrences of its pair, a third of the pairs at a time, so that
only a third of them lie on disk at once.  What comes back is summed per text and per
word.  The commonest words, of which there is a fixed number, are looked up in every
task; the others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import mix, small_batches, texts_of, word_hashes
from loanlake.session import cut_lineage, scratch_dir, shuffles_removed
from loanlake.sources.storage import read_table, replace_table

#: Counts up to this one are discounted; higher ones are taken as reliable.
RELIABLE = 4
#: Stands before the first word of a text and after its last.
MARK = np.int64(-1)
#: Words that every task knows, at most.
COMMON = 2**18
#: The pairs are counted in so many parts, one after the other.
PARTS = 3
#: Bytes of text whose pairs one task counts at a time.
CELL_BYTES = 10_000_000

_SUMS = [f"s{i}" for i in range(7)]
_WORDS = "word long, n long"
_FOUND = "of_text boolean, id long, word long, " + ", ".join(f"{s} double" for s in _SUMS)


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Katz's factor for counts 0 to ``RELIABLE``; ``of_counts[r]`` items occur r times.

    The factors free exactly the share of items seen once.  Where the counts are
    too few or uneven for Good-Turing, a fixed discount of one half is used.
    """
    r = np.arange(1, RELIABLE + 1)
    n = np.maximum(of_counts[1:RELIABLE + 2].astype(float), 0)
    factor = np.ones(RELIABLE + 1)
    if (n > 0).all():
        common = (RELIABLE + 1) * n[RELIABLE] / n[0]
        good_turing = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common) if common < 1 else np.zeros(RELIABLE)
        if ((good_turing > 0) & (good_turing < 1)).all():
            factor[1:] = good_turing
            return factor
    factor[1:] = (r - 0.5) / r
    return factor


@dataclass
class Words:
    """What holds for single words: totals of the training texts, and the counts of the commonest words.

    ``shares[n]`` is the probability of a word seen n times, up to ``RELIABLE``; above, it is n / ``total``.
    """

    tokens: int
    distinct: int
    total: float
    shares: np.ndarray
    common: np.ndarray
    n: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the common ones; other words stay as they are, below zero."""
        if not len(self.common):
            return words
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[at] == words, at, words)

    def share(self) -> np.ndarray:
        """Probability of each common word."""
        return np.where(self.n <= RELIABLE, self.shares[np.minimum(self.n, RELIABLE)], self.n / self.total)

    def share_of(self, n: Column) -> Column:
        """Probability of a word seen ``n`` times."""
        out = n / F.lit(self.total)
        for r, share in enumerate(self.shares):
            out = F.when(n == r, float(share)).otherwise(out)
        return out

    def unit(self) -> float:
        """log10 of what a word's count plus one half is divided by for its probability under such counts."""
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(words, sizes): the words of each text and its end, as numbers below zero."""
    hashes, offsets = word_hashes(texts)
    return np.insert(~(hashes >> np.uint64(1)).view(np.int64), offsets[1:], MARK), np.diff(offsets) + 1


def count_words(rows: DataFrame, path: str) -> tuple[DataFrame, Words]:
    """The words of the training texts with their counts, as a table at ``path``, and what sums them up."""
    def run(batches):
        for batch in small_batches(batches, "text"):
            words, n = np.unique(_words_of(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    replace_table(texts_of(rows, "text").mapInArrow(run, _WORDS).groupBy("word").agg(F.sum("n").alias("n")), path)
    words = read_table(rows.sparkSession, path, rows.sparkSession.createDataFrame([], _WORDS).schema)
    by_n = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toArrow()
    n, found = (by_n.column(c).to_numpy().astype(np.int64) for c in ("n", "words"))
    of_counts = np.bincount(np.minimum(n, RELIABLE + 2), found, minlength=RELIABLE + 3)
    seen = np.arange(RELIABLE + 1)
    kept = seen * discounts(of_counts)
    freed = float(((seen - kept) * of_counts[:RELIABLE + 1]).sum())
    kept[0] = max(freed, 0.5)
    tokens = int((n * found).sum())
    total = tokens - freed + kept[0]
    fits = n[np.cumsum(found) <= COMMON]
    common = words.where(F.col("n") >= int(fits[-1])).orderBy("word").toArrow() if len(fits) else words.limit(0).toArrow()
    return words, Words(tokens, int(found.sum()), total, kept / total,
                        *(common.column(c).to_numpy().astype(np.int64) for c in ("word", "n")))


def _send(words: Words, part: int, cells: int):
    """Every word with the one before it, for those of one part of the words before.

    ``way`` is odd in training texts.
    """
    # A word that fills more than a cell is dealt to several by what follows it.
    ways = 1 + words.n * cells * PARTS // max(words.tokens, 1)

    def run(batches):
        for batch in small_batches(batches, "text"):
            own, sizes = _words_of(batch.column("text"))
            before = np.concatenate([[MARK], own[:-1]])
            at = np.flatnonzero(before.view(np.uint64) % np.uint64(PARTS) == part)
            word, before = words.places(own[at]), words.places(before[at])
            text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[at]
            way = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int32)[text]
            if len(ways):
                wide = np.flatnonzero((before >= 0) & (ways[np.maximum(before, 0)] > 1))
                way[wide] += 2 * (mix(word[wide].view(np.uint64)) % ways[before[wide]].astype(np.uint64)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("key").to_numpy()[text]), pa.array(way), pa.array(before), pa.array(word)],
                                             ["key", "way", "before", "word"])

    return run


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, group): where one of each distinct value stands, and the group of every value."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    group = np.empty(len(values), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group


def _match(words: Words):
    """Counts of a task's pairs, and what they mean for the words before and for the texts.

    Sums of a word before: its pairs seen once to five times, all counts above
    ``RELIABLE``, and the probabilities of the common words seen after it; those of
    other words follow as rows with that word.  Sums of a text: words whose pair was
    not seen just once, those seen two to four times, and logarithms of higher counts
    and of common words in unseen pairs.  Rows of a text with a word count how often
    it stands there as an uncommon word, as one in an unseen pair, and before one.
    """
    share = words.share()

    def rows(of_text, ids, word, *sums):
        size = len(ids)
        sums = [*sums, *[np.zeros(size)] * (len(_SUMS) - len(sums))]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, of_text)), pa.array(ids), pa.nulls(size, pa.int64()) if word is None else pa.array(word),
             *(pa.array(s.astype(float)) for s in sums)], ["of_text", "id", "word", *_SUMS])

    def named(places):
        return np.where(places >= 0, words.common[np.maximum(places, 0)], places) if len(words.common) else places

    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        key, way, before, word = (table.column(c).to_numpy() for c in ("key", "way", "before", "word"))
        del batches, table
        first, place = _groups(mix(before.view(np.uint64)) + word.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        n = np.bincount(place, way & 1).astype(np.int64)
        learnt = n > 0
        left, right, times = before[first][learnt], word[first][learnt], n[learnt]
        ids, at = np.unique(left, return_inverse=True)
        usual = right >= 0
        after = np.zeros(len(right))
        after[usual] = share[right[usual]]
        yield rows(False, named(ids), None, *(np.bincount(at[times == r], minlength=len(ids)) for r in range(1, RELIABLE + 2)),
                   np.bincount(at, np.where(times > RELIABLE, times, 0), len(ids)), np.bincount(at, after, len(ids)))
        yield rows(False, named(left[~usual]), right[~usual], np.ones((~usual).sum()))

        seen = n[place]
        other = np.flatnonzero(seen != 1)
        ids, at = np.unique(key[other], return_inverse=True)
        times, right = seen[other], word[other]
        logs = np.where(times > RELIABLE, np.log10(np.maximum(times, 1)), 0)
        new = (times == 0) & (right >= 0)
        logs[new] = np.log10(share[right[new]])
        yield rows(True, ids, None, np.bincount(at, minlength=len(ids)),
                   *(np.bincount(at[times == r], minlength=len(ids)) for r in range(2, RELIABLE + 1)), np.bincount(at, logs, len(ids)))
        rare, new = word < 0, seen == 0
        yield rows(True, key[rare], word[rare], np.ones(rare.sum()), new[rare])
        yield rows(True, key[new], named(before[new]), np.zeros(new.sum()), np.zeros(new.sum()), np.ones(new.sum()))

    return run


def _contexts(found: DataFrame, counts: DataFrame, words: Words) -> tuple[DataFrame, np.ndarray]:
    """(word, n, scale, fall) and the discounted pair counts up to ``RELIABLE``.

    ``scale``: log10 of what a discounted count after the word is worth.  ``fall``: log10
    of what backing off there has over that.
    """
    sums = found.where(~F.col("of_text"))
    own = sums.where("word is null")
    of_counts = own.agg(*(F.coalesce(F.sum(s), F.lit(0.0)) for s in _SUMS[:RELIABLE + 1])).first()
    kept = np.arange(RELIABLE + 1) * discounts(np.array([0, *of_counts]))
    rare = sums.where("word is not null").join(counts, "word").select(
        "id", F.lit(0.0).alias("kept"), (F.col("s0") * words.share_of(F.col("n"))).alias("seen"))
    own = own.select("id", sum((F.col(_SUMS[r - 1]) * float(kept[r]) for r in range(1, RELIABLE + 1)), F.col("s5")).alias("kept"),
                     F.col("s6").alias("seen"))
    after = own.unionByName(rare).groupBy(F.col("id").alias("word")).agg(F.sum("kept").alias("kept"), F.sum("seen").alias("seen"))
    # Where no low count frees any mass, half a count is set aside for unseen pairs.
    left = F.greatest(1 - F.col("kept") / F.col("n"), 0.5 / (F.col("n") + 0.5))
    scale = F.log10((1 - left) / F.col("kept"))
    backoff = F.log10(left / F.greatest(1 - F.col("seen"), F.lit(float(words.shares[0]))))
    return counts.join(after, "word").select("word", "n", scale.alias("scale"), (backoff - scale).alias("fall")), kept


def _sum_up(words: Words, scale: np.ndarray, once: float):
    """What each text's own words add to its scores, as far as they are common; each pair counts as seen once."""
    base, scale = np.log10(words.n + 0.5) - words.unit(), scale + once

    def run(batches):
        for batch in small_batches(batches, "text"):
            own, sizes = _words_of(batch.column("text"))
            place = words.places(own)
            text = np.repeat(np.arange(len(sizes)), sizes)
            usual = place >= 0
            at, place = text[usual], place[usual]
            known = np.bincount(at, minlength=len(sizes))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "train", "key")), pa.array(sizes), pa.array(known),
                 pa.array(np.bincount(at, base[place], len(sizes))),
                 pa.array(np.bincount(at, scale[place], len(sizes)) + (sizes - known) * once)],
                ["doc_id", "train", "key", "tokens", "known", "base", "score"])

    return run


def score(docs: DataFrame, train: Column) -> DataFrame:
    """Score every text by a model of the rows for which ``train`` holds.

    Returns per row ``doc_id``, ``train``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability under add-one-half word counts) and ``score``
    (under the backoff model).  A null text counts as empty: its only token is the
    end.  Repeated rows count as often as they occur and score alike.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"), F.xxhash64("doc_id", "text").alias("key"))
    with scratch_dir(spark, "language_model") as folder, shuffles_removed(spark):
        counts, words = count_words(rows.where("train"), f"{folder}/words")
        size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        cells = 1 + size // (PARTS * CELL_BYTES)
        for part in range(PARTS):
            sent = texts_of(rows, "key", "train", "text").mapInArrow(
                _send(words, part, cells), "key long, way int, before long, word long")
            met = sent.repartition(cells, "before", F.shiftright("way", 1)).mapInArrow(_match(words), _FOUND)
            replace_table(met.groupBy("of_text", "id", "word").agg(*(F.sum(s).alias(s) for s in _SUMS)), f"{folder}/found{part}")
        found = spark.read.schema(_FOUND).parquet(*(f"{folder}/found{part}" for part in range(PARTS)))
        contexts, kept = _contexts(found, counts, words)
        replace_table(contexts, f"{folder}/contexts")
        contexts = read_table(spark, f"{folder}/contexts", contexts.schema)
        least = int(words.n.min()) if len(words.n) else words.tokens + 1
        scale = contexts.where(F.col("n") >= least).orderBy("word").select("scale").toArrow().column("scale").to_numpy()
        logs = np.log10(kept[1:])
        # What the common words' sums lack, by the key that equal rows share.
        n, none = F.coalesce("n", F.lit(0)), F.lit(0.0)
        texts = found.where("of_text")
        by_word = texts.where("word is not null").join(contexts, "word", "left").select(
            F.col("id").alias("key"), none.alias("copies"), F.when(n > 0, F.col("s0")).otherwise(0.0).alias("known"),
            (F.col("s0") * (F.log10(n + 0.5) - words.unit())).alias("base"),
            (F.col("s0") * F.coalesce("scale", none) + F.col("s1") * F.log10(words.share_of(n))
             + F.col("s2") * F.coalesce("fall", none)).alias("score"))
        by_pair = texts.where("word is null").select(
            F.col("id").alias("key"), none.alias("copies"), none.alias("known"), none.alias("base"),
            sum((F.col(_SUMS[r]) * float(logs[r]) for r in range(1, RELIABLE)), F.col("s4") - F.col("s0") * float(logs[0])).alias("score"))
        copies = rows.select("key", F.lit(1.0).alias("copies"), none.alias("known"), none.alias("base"), none.alias("score"))
        rest = cut_lineage(by_word.unionByName(by_pair).unionByName(copies).groupBy("key").agg(
            *(F.sum(c).alias(f"all_{c}") for c in ("copies", "known", "base", "score"))))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    own = texts_of(rows, "doc_id", "train", "key", "text").mapInArrow(
        _sum_up(words, scale, float(logs[0])),
        f"doc_id {id_type}, train boolean, key long, tokens long, known long, base double, score double")
    whole = lambda name: F.col(name) + F.col(f"all_{name}") / F.col("all_copies")
    return own.join(rest, "key").select(
        "doc_id", "train", F.col("tokens").alias("n_tokens"), F.round(whole("known")).cast("long").alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), whole("base").alias("base_score"), whole("score").alias("score"))
