"""Text quality from trusted good examples and unlabelled text.

Positive-unlabelled learning: only labels of good texts are used as examples;
the rest of the corpus is a mixture of good and bad in which the share of good
texts, the class prior, is estimated from both; labels of bad texts are not needed.
The model minimises the non-negative
unbiased risk, so it cannot gain by fitting the unlabelled texts beyond what
that share allows.  It reads the text alone: shares of letter cases, symbols and
repeated words, and lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import small_batches, text_buffer, texts_of, word_hashes
from loanlake.operators.joins import join_small

#: Good examples, and texts of the whole corpus, that the model is fitted on: at most so many of each (expected number).
FIT_ROWS = 40_000
THRESHOLD = 0.3

_CLASSES = [np.isin(np.arange(256), [*members]) for members in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?", b"!", b"|#$%&*<>={}[]\\^~_@/+`", b"\n", range(128, 256))]


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; an empty or null text gives zeros."""
    data, offsets = text_buffer(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    size = np.diff(offsets)
    shares = []
    for members in _CLASSES:
        total = np.concatenate([[0], np.cumsum(members[data], dtype=np.int32)])
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
    words, at = word_hashes(texts)
    count = np.diff(at)
    again = np.zeros(len(words) + 1, np.int64)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    repeated = (again[at[1:]] - again[np.minimum(at[:-1] + 1, at[1:])]) / np.maximum(count, 1)
    distinct = np.array([_distinct(words[a:b]) for a, b in zip(at[:-1], at[1:])]) / np.maximum(count, 1)
    shares = np.array([*shares, np.maximum(repeated, 0), np.where(count > 0, 1 - distinct, 0)]).T.reshape(len(size), -1)
    lengths = np.array([np.log1p(size), np.log1p(count), np.log1p(size / np.maximum(count, 1))]).T
    return np.hstack([shares, np.sqrt(shares), lengths, lengths ** 2 / 10])


def _distinct(words: np.ndarray) -> int:
    ordered = np.sort(words)
    return int((ordered[1:] != ordered[:-1]).sum()) + (len(words) > 0)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        layer = np.tanh(_with_one(np.clip((rows - self.mean) / self.scale, -8, 8)) @ self.hidden)
        return _with_one(layer) @ self.output

    def score(self, text: Column | str) -> Column:
        """Probability that a text is good; a null or empty text gets a score too."""
        def run(texts: pa.Array) -> pa.Array:
            parts = [1 / (1 + np.exp(-self.margin(features(part.column(0)))))
                     for part in small_batches([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
            return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

        return F.arrow_udf(run, "double")(text)


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            units: int = 12, steps: int = 400, rate: float = 0.03) -> QualityModel:
    """Minimise  prior * E+[loss(f)] + max(0, Eu[loss(-f)] - prior * E+[loss(-f)])  by Adam."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    rows = _with_one(np.clip((np.vstack([positive, unlabelled]) - mean) / scale, -8, 8))
    split = len(positive)
    random = np.random.default_rng(7)
    weights = [random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], units)), random.normal(0, units ** -0.5, units + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        layer = _with_one(np.tanh(rows @ weights[0]))
        margin = np.clip(layer @ weights[1], -30, 30)
        good = 1 / (1 + np.exp(-margin))  # slope of loss(-f); that of loss(f) is good - 1
        negative = np.logaddexp(0, margin[split:]).mean() - prior * np.logaddexp(0, margin[:split]).mean()
        slope = np.empty_like(margin)
        if negative >= 0:
            slope[:split] = prior * (good[:split] - 1 - good[:split]) / split
            slope[split:] = good[split:] / (len(rows) - split)
        else:  # the negative part is over-fitted: step back from it
            slope[:split] = prior * good[:split] / split
            slope[split:] = -good[split:] / (len(rows) - split)
        inner = slope[:, None] * weights[1][:-1] * (1 - layer[:, :-1] ** 2)
        for weight, moment, gradient in zip(weights, moments, (rows.T @ inner, layer.T @ slope)):
            gradient = gradient + 1e-4 * weight
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.999 * moment[1] + 0.001 * gradient ** 2
            weight -= rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, *weights)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    A model fitted on half of each scores the other half.  Above any score, the
    unlabelled texts hold at least the good ones' share times the prior.  So the
    ratio of the two shares is never below the prior, and it comes closest where
    hardly any bad text scores as high; few texts there are allowed for.  A second
    round starts from the first one's result, which is too high if its model, fitted
    with a prior of one half, tells the texts apart badly.
    """
    prior = 0.5
    # A single text has no second half.
    other = [rows[1::2] if len(rows) > 1 else rows for rows in (positive, unlabelled)]
    chance = np.sqrt(np.log(20) / 2) * sum(len(rows) ** -0.5 for rows in other)
    for _ in range(2):
        model = fit_positive_unlabelled(positive[::2], unlabelled[::2], prior)
        good, mixed = (np.sort(-model.margin(rows)) for rows in other)
        good_share = np.arange(1, len(good) + 1) / len(good)
        mixed_share = np.searchsorted(mixed, good, "right") / len(mixed)
        best = np.argmin((mixed_share + chance) / good_share)
        prior = float(np.clip(mixed_share[best] / good_share[best], 0.01, 0.99))
    return prior


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on about ``fit_rows`` good examples and as many documents of all kinds, chosen by a hash of the id.

    The two are sampled apart, so a few labels in a large corpus all serve.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); only the good ones
    serve.  Without any good
    example every text gets a score of one half or more.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = good.where(_chosen(fit_rows, docs.select("doc_id").join(good, "doc_id", "left_semi").count())).withColumn("good", F.lit(True))
    count = _feature_count()
    sample = (join_small(texts_of(docs, "doc_id", "text").withColumn("mixed", _chosen(fit_rows, docs.count())), good, "doc_id", "left")
              .where("mixed or good").select(F.arrow_udf(_feature_lists, "array<double>")("text").alias("row"), "mixed",
                                             F.coalesce("good", F.lit(False)).alias("good")).toPandas())
    rows = np.array(sample["row"].tolist(), float).reshape(-1, count)
    good_rows, rows = rows[sample["good"].to_numpy(bool)], rows[sample["mixed"].to_numpy(bool)]
    if not len(good_rows) or not len(rows):
        return QualityModel(np.zeros(count), np.ones(count), np.zeros((count + 1, 1)), np.zeros(2))
    return fit_positive_unlabelled(good_rows, rows, estimate_prior(good_rows, rows))


def _chosen(wanted: int, available: int) -> Column:
    """Whether a document is among about ``wanted`` of those ``available``."""
    share = min(1.0, wanted / max(available, 1))
    return F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000_000)) < int(share * 1_000_000_000)


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array([row for part in small_batches([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
                     for row in features(part.column(0)).tolist()], pa.list_(pa.float64()))


def _feature_count() -> int:
    return features(pa.array([""])).shape[1]
