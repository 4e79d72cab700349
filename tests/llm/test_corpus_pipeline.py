"""Each stage of the cleaning pipeline on made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import prose

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture()
def corpus(spark, scratch_dir):
    """Documents with copies, a benchmark passage and made-up passwords, and the tables beside them."""
    item = prose(900, 30)
    texts = [prose(i, 90) + "." for i in range(60)]
    texts += [texts[0], texts[1] + " more", f"{prose(70, 40)} {item} {prose(71, 40)}", f"{prose(72, 60)} password=abcdef12 {prose(73, 10)}", "", None]
    texts += [" ".join(w.upper() + "!!" for w in prose(i, 50).split()) for i in range(20)]
    rows = [(i, t, "en", "web", len(t) if t else None) for i, t in enumerate(texts)] + [(None, prose(99, 50), "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in [*range(0, 60, 2), *range(66, 86, 2)]], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    return spark.read.parquet(f"{scratch_dir}/documents.parquet"), scratch_dir


def ids(rows):
    return {row.doc_id for row in rows.collect()}


def test_stages_remove_what_they_should(spark, corpus):
    docs, folder = corpus
    every = ids(docs)
    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert good.columns == COLUMNS and set(range(60)) - ids(good) == set() and len(ids(good) & set(range(66, 86))) <= 1
    assert every - ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == {60, 61}
    assert every - ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == {62}
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert set(masked) == every and "[SECRET]" in masked[63].text and masked[63].n_chars == len(masked[63].text)
    tokens = {r.doc_id: r for r in corpus_pipeline.tokenise(spark, docs, folder).collect()}
    assert set(tokens) == every and tokens[64].n_tokens == 0 and tokens[0].n_bytes == masked[0].n_chars


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[1:])
def test_stages_take_empty_tables(spark, corpus, name, stage):
    docs, folder = corpus
    assert stage(spark, docs.where("false"), folder).count() == 0
