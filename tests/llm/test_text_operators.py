"""Corpus operators against plain Python versions, on small invented texts with
nulls, empty and repeated rows, and columns whose names clash with inner ones."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlake.llm import (
    bpe, decontamination, html_text, language_model, near_dedup, packing, quality, secrets, tool_calls, vector_dedup, words)
from loanlake.session import checkpoint_dir

WORDS = [a + b for a in "ba ke li mo nu".split() for b in "ra ste vin do".split()]


def prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(60)) for _ in range(size))


def table(spark, texts):
    """Documents with ids from 0, a NULL id at the end, and extra columns."""
    rows = [(i, t, "x", 1, 2.0) for i, t in enumerate(texts)] + [(None, "without id", "x", 1, 2.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, row int, size double")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_word_hashes_agree_with_a_plain_split():
    texts = ["A b\tB  a", None, "", " \n ", "É é\x0b" + "x" * 700_000 + " b", "Ab aB"]
    hashes, offsets = words.word_hashes(pa.array(texts))
    known = {}
    for text, begin, end in zip(texts, offsets[:-1], offsets[1:]):
        own = split(text)
        assert len(own) == end - begin
        for word, value in zip(own, hashes[begin:end].tolist()):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 60 + i) for i in range(12)]
    edited = [" ".join(w if k % 50 != i else "changed" for k, w in enumerate(base[i].split())) for i in range(12)]
    texts = base + edited + [base[0], "One two", "one  TWO", "", None, " ", "one two three four"]
    sets = [{tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if (own := split(t)) else set() for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = min(low[i], low[j])
    got = {r["doc_id"]: r for r in near_dedup.near_duplicate_classes(table(spark, texts), width=4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == low
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert got[None]["kept"] and got[None]["component_id"] is None
    assert near_dedup.near_duplicate_classes(table(spark, []).where("false")).isEmpty()


def test_near_duplicates_in_a_large_loose_group(spark, monkeypatch):
    # Made-up variants of one text: most are too different to be linked, but every fifth has a close copy.
    monkeypatch.setattr(near_dedup, "BLOCK", 20_000)
    draw, base, texts = random.Random(9), prose(900, 200).split(), []
    for i in range(500):
        own = [w if draw.random() > 0.035 else f"own{i}x{k}" for k, w in enumerate(base)]
        texts.append(" ".join(own))
        if i % 5 == 0:
            texts.append(" ".join(w if k not in (40, 90, 140) else f"copy{i}" for k, w in enumerate(own)))
    sets = [{tuple(own[i:i + 4]) for i in range(len(own) - 3)} for own in map(str.split, texts)]
    low = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    for _ in range(20):
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_classes(table(spark, texts), width=4).collect()}
    assert len(set(low)) > 100 and [got[i] for i in range(len(texts))] == low


def test_decontamination_finds_edited_copies_only(spark):
    items = [prose(100 + i, 40) for i in range(5)]
    edited = " ".join(w if k % 7 else "other" for k, w in enumerate(items[1].split()))
    texts = [prose(1, 300) + " " + items[0] + " " + prose(2, 50), prose(3, 500), edited.upper(), None, "", items[2] + " " + items[3]]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "a b")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (2, 1), (5, 2), (5, 3)}
    assert decontamination.find_contamination(table(spark, texts), benchmark.where("false")).isEmpty()


@pytest.mark.parametrize("every", [3, 4, 5, 6])
def test_decontamination_finds_copies_without_long_intact_runs(spark, every):
    items = [prose(200 + i, 16 + 4 * i) for i in range(10)]
    # Copies with words changed on purpose; their originals are not in the corpus.
    edited = [" ".join(w if k % every != every - 1 else "other" for k, w in enumerate(item.split())) for item in items]
    texts = [prose(20 + i, 50) + " " + text + " " + prose(40 + i, 50) for i, text in enumerate(edited * 3)]
    found = decontamination.find_contamination(table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i % 10) for i in range(30)}


def test_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(bpe.token_bytes(bpe.read_ranks(path)))}
    library = tiktoken.Encoding("own", pat_str=bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(5)
    odd = "aab \n\t'sé漢👍🏽  \x85\x1c-=._٣Ⅷʼ!́"
    texts = ["".join(chosen.choice(odd) * chosen.choice([1, 1, 2, 9]) for _ in range(60)) for _ in range(300)]
    texts += [None, "", "<|endoftext|>", "it's  we'll 'S", prose(1, 3000)]
    texts += ["".join(f"a{chr(c)}b {chr(c)}1" for c in range(at, at + 3000) if not 0xD800 <= c < 0xE000) for at in range(0, 0x32000, 3000)]
    for row in bpe.decode(bpe.encode(table(spark, texts), path), path).where("doc_id is not null").collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert row["starts"] == library.decode_with_offsets(row["ids"])[1]


def test_language_model_counts_and_normalisation(spark):
    texts = [prose(i % 30, 80) for i in range(60)] + [None, "", "never seen words"]
    docs = table(spark, texts)
    train = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)) & F.coalesce(F.col("doc_id") < 62, F.lit(True))
    counts = Counter(w for i, t in [*enumerate(texts), (0, "without id")] if i % 5 != 1 and i < 62 for w in [*split(t), "<end>"])
    total = sum(counts.values())
    pairs = Counter(p for i, t in [*enumerate(texts), (0, "without id")] if i % 5 != 1 and i < 62
                    for own in [["<end>", *split(t), "<end>"]] for p in zip(own, own[1:]))
    alone, after = plain_katz(counts, pairs)
    for row in language_model.score(docs, train).where("doc_id is not null").collect():
        own = [*split(texts[row["doc_id"]]), "<end>"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(sum(math.log10(after(v, w)) for v, w in zip(["<end>", *own], own)))
    for before in [*list(counts)[:50], "<end>", "never"]:
        assert sum(after(before, w) for w in alone) == pytest.approx(1)


def test_language_model_with_few_common_words_and_many_cells(spark, monkeypatch):
    docs = table(spark, [prose(i % 30, 80) for i in range(60)] + [None, "", "never seen words"])
    scores = lambda: {r["doc_id"]: r for r in language_model.score(docs, F.col("doc_id") % 5 != 1).where("doc_id is not null").collect()}
    usual = scores()
    monkeypatch.setattr(language_model, "COMMON", 40)
    monkeypatch.setattr(language_model, "CELL_BYTES", 2000)
    for key, row in scores().items():
        assert row["n_known"] == usual[key]["n_known"]
        assert (row["base_score"], row["score"]) == pytest.approx((usual[key]["base_score"], usual[key]["score"]))


def test_language_model_leaves_little_on_disk(spark):
    chosen = np.random.default_rng(5)
    texts = [" ".join(f"word{n}" for n in chosen.integers(0, 5000, 1000)) for _ in range(150)]
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    folders = [f.getPath() for f in env.blockManager().diskBlockManager().localDirs()]
    folders.append(checkpoint_dir(spark).removeprefix("file:"))
    used = lambda: sum(f.stat().st_size for folder in folders for f in Path(folder).rglob("*") if f.is_file())
    docs, before = table(spark, texts), used()
    scored = language_model.score(docs, F.col("doc_id") % 5 != 1)
    for _ in range(20):
        if (left := used() - before) < sum(map(len, texts)) / 2:
            break
        time.sleep(0.5)
    assert left < sum(map(len, texts)) / 2
    assert scored.count() >= len(texts)


def plain_katz(counts, pairs):
    """Probability of each word, None being a word never seen, and of a word after another."""
    def discounted(table):
        factor = language_model.discounts(np.bincount([min(n, 6) for n in table.values()], minlength=7))
        return {k: n * factor[n] if n <= 4 else n for k, n in table.items()}

    kept = discounted(counts)
    kept[None] = max(sum(counts.values()) - sum(kept.values()), 0.5)
    alone = {w: n / sum(kept.values()) for w, n in kept.items()}
    follow = {}
    for (before, word), n in discounted(pairs).items():
        follow.setdefault(before, {})[word] = n / counts[before]

    def after(before, word):
        word, seen = word if word in alone else None, follow.get(before)
        if not seen:
            return alone[word]
        left = max(1 - sum(seen.values()), 0.5 / (counts[before] + 0.5))
        if word in seen:
            return seen[word] / sum(seen.values()) * (1 - left)
        return left * alone[word] / sum(p for w, p in alone.items() if w not in seen)

    return alone, after


def test_secrets_match_patterns_and_weak_parts_need_company(spark):
    # All credentials here are made up for the test.
    bare = "Zm9vYmFyMTIzNDU2Nzg5MGFi"
    texts = [f"é password = 'abc123' token:x secret=a.b_c-d {'0a' * 14}", f"AKIA{'B7' * 8} then {bare}", f"alone {bare}", None, "",
             f"https://db.example.org/x {'y ' * 400} {bare}", "API-key=1234567 APIKEY=1234567"]
    found = {r["doc_id"]: r for r in secrets.find_secrets(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        base = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 6]
        base += [(m.start(), k, m.end()) for k, p in ((1, secrets.ACCESS), (2, secrets.HEX)) for m in re.finditer(p, text)]
        assert [tuple(s) for s in found[i]["strong"]] == sorted(base)
    assert [len(found[i]["linked"]) for i in range(len(texts))] == [0, 1, 0, 0, 0, 0, 0]
    masked = spark.createDataFrame([("é ab cd", [(2, 0, 4), (3, 1, 4)])], "t string, s array<struct<start:int,rank:int,end:int>>")
    assert masked.select(secrets.redacted(F.col("t"), F.col("s"), "*")).first()[0] == "é * cd"


def test_secret_keys_are_found_behind_long_names(spark):
    # All credentials here are made up for the test.
    key = "wJalrXUtnFEMIKMDENGbPxRfiCYEXAMPLEKEYab7"
    names = ["", "aws_secret_access_key=", "the_secret_access_key_of_the_backup_account_in_the_other_region="]
    texts = [f"AKIA{'B7' * 8} {name}{key} end" for name in names]
    found = {r["doc_id"]: r["linked"] for r in secrets.find_secrets(table(spark, texts)).collect()}
    for i, name in enumerate(names):
        assert [tuple(s) for s in found[i]] == [(21, 3, 21 + len(name + key))]


def test_ordinary_links_and_phrases_are_no_secrets(spark):
    texts = ["See https://example.org/news about the 2021-covid-vaccination-report-update", "https://a.example/x?id=12345678901234567890 and more",
             "Read https://example.org/2024/01/a-long-story-of-20-words and https://example.com/b_c-d", "The-2024-Annual-Report-Of-The-Company https://example.org"]
    assert all(not r["strong"] and not r["linked"] for r in secrets.find_secrets(table(spark, texts)).collect())


def test_masking_needs_no_ids(spark):
    # The passwords are made up for the test.
    rows = [(None, "password=abcdef1 end", 20), (None, "secret: tttttttt", 16), (7, "token=12345678", 14), (7, "clean text", 10), (7, None, None), (8, "token=12345678", 14)]
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(None, "[SECRET] end", 12), (None, "[SECRET]", 8), (7, "[SECRET]", 8), (7, "clean text", 10), (7, None, None), (8, "[SECRET]", 8)], key=str)


def test_quality_is_learnt_from_good_examples(spark):
    good, bad = [prose(i, 80) + "." for i in range(200)], [" ".join(w.upper() + "!!" for w in prose(i, 50).split()) for i in range(60)]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 260, 2)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    score = {r[0]: r[1] for r in docs.select("doc_id", model.score("text")).collect()}
    held_out = range(1, 260, 2)
    assert sum((score[i] >= 0.3) == (i < 200) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in score.values())


def test_bad_texts_are_rejected_without_labels_of_bad_ones(spark):
    good, bad = [prose(i, 80) + "." for i in range(400)], [" ".join(w.upper() + "!!" for w in prose(i, 50).split()) for i in range(200)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 400, 2)], "doc_id long, quality int")
    score = dict(docs.where("doc_id is not null").select("doc_id", quality.fit(docs, labels).score("text")).collect())
    assert sum(score[i] >= quality.THRESHOLD for i in range(1, 400, 2)) >= 190
    assert sum(score[i] < quality.THRESHOLD for i in range(400, 600)) >= 190
    assert quality.fit(docs.where("false"), labels).score("text") is not None


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_prior_is_close_to_the_share_of_good_rows(share):
    draw = np.random.default_rng(6)
    rows = draw.normal(size=(6000, 4))
    rows[int(share * 6000):] += 3
    assert quality.estimate_prior(draw.normal(size=(2000, 4)), draw.permutation(rows)) == pytest.approx(share, abs=0.06)


def test_few_labels_all_serve_in_a_large_corpus(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "estimate_prior", lambda positive, unlabelled: 0.5)
    monkeypatch.setattr(quality, "fit_positive_unlabelled", lambda positive, unlabelled, prior: sizes.append((len(positive), len(unlabelled))))
    labels = spark.createDataFrame([(i * 100, int(i < 20)) for i in range(30)], "doc_id long, quality int")
    quality.fit(table(spark, [prose(i, 5) for i in range(3000)]), labels, fit_rows=100)
    assert sizes[0][0] == 20 and 50 < sizes[0][1] < 150


def test_shards_are_balanced_and_keep_groups(spark):
    texts = [prose(i // 3, 20 + i % 3 * 0) for i in range(3000)] + [None, ""] + ["hot text"] * 1500
    rows = packing.pack(table(spark, texts), 4).toPandas()
    assert len(rows) == len(texts) + 1
    for shard, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    size = rows.groupby("shard")["size"].sum()
    assert size.max() <= 1.03 * size.min()
    cold = rows[rows["doc_id"] < 3000]
    assert (cold.groupby(cold["doc_id"] // 3)["shard"].nunique() == 1).all()
    assert packing.pack(table(spark, []).where("false"), 4).isEmpty()


def test_groups_that_fit_a_shard_stay_whole(spark):
    texts = [prose(i, 20) for i in range(3000)] + ["second " * 20] * 150 + ["third " * 15] * 170
    rows = packing.pack(table(spark, texts), 16).toPandas()
    for begin, end in ((3000, 3150), (3150, 3320)):
        assert rows[rows["doc_id"].between(begin, end - 1)]["shard"].nunique() == 1
    size = rows.groupby("shard")["size"].sum()
    assert size.max() <= 1.05 * size.min()


def test_visible_text():
    page = ("<title>no</title><p>a <b>b</b>\n c<p>two<ul><li>x<li>y<ol><li>z</ol></ul><table><tr><td>1<td>22<tr><th>333<td>4</table>"
            "<div hidden>no</div><span style='display: none'>no</span><script>if (a<b) no</script><pre>k  l\n m</pre>&lt;end<br>!")
    assert html_text.visible_text(page) == "a b c\n\ntwo\n\n- x\n- y\n  1. z\n\n1    22\n333  4\n\nk  l\n m\n\n<end\n!"
    assert html_text.visible_text(None) == html_text.visible_text("") == ""


def test_only_hidden_elements_are_left_out():
    shown = ['title="the hidden cost"', 'class="menu hidden md:block"', "data-style='display:none'", 'style="display:none; display:block"',
             "alt='a > b' title=hidden", 'style="--x-display: none"']
    for attributes in shown:
        assert html_text.visible_text(f"<p>a</p><div {attributes}>b</div>") == "a\n\nb"
    for attributes in ["hidden", 'class="x"hidden', "HIDDEN=''", "hidden/", "style=display:none", "style='color: red; Visibility : HIDDEN !important'",
                       'style="display&#58;none"', "style='display:none!important;display:block'"]:
        assert html_text.visible_text(f"<p>a</p><div {attributes}>b</div>") == "a"


def test_text_directly_in_a_table_comes_before_it():
    page = "<p>a</p><table> one <tr> two<td>1</td> <td>2</td></tr> <tr>&amp; three<td>3</table>b"
    assert html_text.visible_text(page) == "a\n\none two& three\n1  2\n3\n\nb"
    assert html_text.visible_text("<table hidden>no<tr>no</table>b<tr>c") == "bc"


def test_cells_over_several_columns_or_rows_keep_the_others_aligned():
    page = ("<table><tr><td>a<td>bb<td>c<tr><td colspan=2>a long heading<td>d<tr><td rowspan='2'>e<td>f<td>g<tr><td>h<td>i"
            "<tr><td colspan=0>j<td colspan=x>k<td>l</table>")
    assert html_text.visible_text(page) == "a  bb  c\na long heading  d\ne  f   g\n   h   i\nj  k   l"
    wide = html_text.visible_text(f"<table><tr><td>{'w' * 5000}<td>x" + "<tr><td>a<td>b" * 1000 + "</table>")
    assert wide.startswith("w" * 5000 + "  x\na" + " " * 201 + "b\n")


def test_stray_quotes_and_cut_off_tags_show_no_markup():
    for tag in ('<p class="a"">', "<p it's>", '<p title=5">', '<p a=b"c>', "<p title='>>'>", '<p title="x>'):
        assert html_text.visible_text(f"a{tag}b</p>") == "a\n\nb"
    assert html_text.visible_text("a<p>b <a href='x") == "a\n\nb"
    assert html_text.visible_text("1 < 2 </ x>b") == "1 < 2 b"


def test_deep_nesting_loses_no_text():
    page = "".join(f"<ul><li>a{i}<table><tr><td>b{i}<td>c{i}" for i in range(400))
    assert html_text.visible_text(page).replace("-", " ").split() == [f"{c}{i}" for i in range(400) for c in "abc"]


def test_visible_elements_inside_invisible_ones_are_shown():
    page = "<div style='visibility:hidden'>no<p style='visibility: visible'>yes<b>bold</b></p>no<i hidden style='visibility:visible'>no</i></div>end"
    assert html_text.visible_text(page) == "yesbold\n\nend"


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="', "<div>", "<p><b>", "<table><b>", "<ul><li>x", "<table><tr><td>x", "</p ", "<!", "<td rowspan=9>",
                                  "<tr><td colspan=1000>x", "<script>"])
def test_long_broken_pages_take_time_in_proportion(part):
    # A megabyte of broken markup, made up for the test.
    start = time.process_time()
    html_text.visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(60, 16))
    vectors = np.vstack([vectors, vectors[:30] + draw.normal(size=(30, 16)) * np.linspace(0, 0.7, 30)[:, None], vectors[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(rows))] == [*links.sum(axis=1).tolist(), *[0] * len(odd)]
    low = np.arange(len(unit))
    for _ in low:
        low = np.minimum(low, np.where(links, low, len(low)).min(axis=1))
    assert [got[i]["component_id"] for i in range(len(unit))] == low.tolist()


def test_vectors_in_many_cells_are_found_and_counted_once(spark, monkeypatch):
    # Small cells and tiles, so that pairs meet in several cells and full cells are compared in parts.
    monkeypatch.setattr(vector_dedup, "TILE", 100)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(1500, 32))
    noise = draw.normal(size=(1500, 32)) * draw.uniform(0, 0.5, 1500)[:, None]
    dense = draw.normal(size=32) + draw.normal(size=(300, 32)) * 0.1
    vectors = np.vstack([base, base + noise, dense, base[:3]]).astype(np.float32)
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    rows = vector_dedup.near_duplicate_vectors(table, cell_size=64).orderBy("vec_id").toPandas()
    assert rows["n_links"].tolist() == links.sum(axis=1).tolist()
    assert (rows["n_links"][3000:3300] >= 298).all() and rows["component_id"][3000:3300].nunique() == 1
    assert vector_dedup.near_duplicate_vectors(table.where("false")).isEmpty()


def test_no_pair_just_above_the_threshold_is_missed(spark):
    draw = np.random.default_rng(5)
    pairs = draw.normal(size=(2, 1500, 64))
    pairs /= np.linalg.norm(pairs, axis=2, keepdims=True)
    base, aside = pairs
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    near = 0.9001 * base + np.sqrt(1 - 0.9001 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(np.vstack([base, near]).tolist())), "vec_id long, embedding array<double>")
    rows = vector_dedup.near_duplicate_vectors(table, cell_size=16).orderBy("vec_id").toPandas()
    assert (rows["n_links"] == 1).all() and rows["component_id"].tolist() == [*range(1500)] * 2


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # Invented calls: a chain of three, one that waits for itself, and broken arguments.
    calls = spark.createDataFrame([
        (1, "a", "add", '{"y": 2, "x": {"b": 1, "a": 2}}', None), (1, "b", "add", '{"x":{},"y":"two"}', "a"), (1, "c", "add", '{"y":1,"z":1}', "b"),
        (1, "d", "add", "{broken", "d"), (2, "a", "other", "{}", "missing"), (None, None, None, None, None)],
        "conv_id long, call_id string, name string, arguments string, parent_id string")
    results = spark.createDataFrame([(1, "a", 5, "late"), (1, "a", 2, "first"), (1, "b", 3, None), (1, "c", 4, "r")],
                                    "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("add", "x", "object", True), ("add", "y", "integer", True)],
                                    "name string, parameter string, type string, required boolean")
    got = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r["step"] for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (2, "a"): 0, (None, None): None}
    assert got[1, "a"]["problems"] == [] and got[1, "b"]["problems"] == ["type:y"]
    assert got[1, "c"]["problems"] == ["missing:x", "unknown:z"]
    assert got[1, "d"]["problems"] == ["arguments are not a JSON object", "no order", "no result"]
    assert got[1, "a"]["canonical"] == '{"arguments":{"x":{"a":2,"b":1},"y":2},"id":"a","name":"add","result":"first"}'
