"""Secrets in text, with multipart credentials linked by position.

Strong patterns (a named assignment, an access identifier, a long hexadecimal
string) are reported by themselves.  A bare high-entropy string or an endpoint
is weak evidence: it is reported only when a complementary part lies within the
same scope, a stretch of ``SCOPE`` characters.  An endpoint's complement is a
credential, so links in ordinary text are left alone.  Parts are linked by an interval
join over (row, stretch), as a semi-join, so a part never yields its pairs.
Everything runs as Spark expressions on code-point positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.joins import join_small
from loanlake.session import cut_lineage

SCOPE = 300
#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "bare", "endpoint")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BARE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
ENDPOINT = r"(?:https?|jdbc:[a-z]+|postgres|mysql|redis|amqp|s3)://[^\x20\x09-\x0D\"'<>]+"
#: Least entropy of a bare string, as a share of what its length or 64 symbols allow.
RANDOM = 0.82
_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, rank: int, value_group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches whose value has ``least`` characters, as spans."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else matches
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), values.alias("v")),
                       lambda gap, match: F.struct(gap.alias("gap"), F.char_length(match["m"]).alias("size"),
                                                   F.char_length(match["v"]).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state, item):
        begin = state["at"] + item["gap"]
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + item["size"]).alias("end")))
        return F.struct((begin + item["size"]).alias("at"),
                        F.when(item["value"] >= least, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda state: state["found"])) \
        .otherwise(F.array().cast(_SPAN))


def looks_random(value: Column) -> Column:
    """Whether a string has upper and lower case and nearly evenly spread characters, as keys have."""
    size = F.char_length(value)
    spread = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda total, letter: total + F.when(
        letter == "", 0.0).otherwise((size - F.char_length(F.replace(value, letter, F.lit("")))) * F.log2(
            size / F.greatest(size - F.char_length(F.replace(value, letter, F.lit(""))), F.lit(1)))))
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & (spread / size >= RANDOM * F.log2(F.least(size, F.lit(64))))


def listed(spans: Column | str) -> Column:
    """kind:start:end of each span, by start and kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, strong, linked): spans of secrets in every row's whole text.

    ``strong`` holds the spans that stand by themselves, ``linked`` the weak parts
    reported because a complementary one is near: arrays of (start, rank, end) in
    code points, ``rank`` indexing ``KINDS``.  A null text counts as empty, a row
    without findings has empty arrays, and repeated rows are judged one by one.
    """
    text = F.coalesce("text", F.lit(""))
    # A name before the value is not part of the key.
    random = lambda s: looks_random(F.regexp_extract(F.substring(text, s["start"] + 1, s["end"] - s["start"]), "([^=]*)=*$", 1))
    found = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), _spans(text, ASSIGN, 0, 2, 6).alias("assign"),
        _spans(text, ACCESS, 1).alias("access"), _spans(text, HEX, 2).alias("hex"),
        # A weak part needs a complement: an access identifier or an endpoint in the same text.
        F.when(text.rlike(f"AKIA|{ENDPOINT}"), F.filter(_spans(text, BARE, 3), random)).otherwise(F.array().cast(_SPAN)).alias("bare"),
        _spans(text, ENDPOINT, 4).alias("endpoint"))
    found = cut_lineage(found)
    strong = F.array_sort(F.concat("assign", "access", "hex"))
    free = F.filter("bare", lambda b: ~F.exists(
        F.concat("assign", "access", "hex", "endpoint"), lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    parts = (found.where((F.size("bare") > 0) | (F.size("endpoint") > 0))
             .select("row", F.explode(F.concat(free, "assign", "access", "endpoint")).alias("part"))
             .select("row", "part.*").withColumn("place", F.floor(F.col("start") / SCOPE)))
    linked = _near(parts.where("rank = 3"), parts.where("rank in (1, 4)")).unionByName(
        _near(parts.where("rank = 4"), parts.where("rank < 4")))
    by_row = linked.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end"))).alias("linked"))
    return found.join(by_row, "row", "left").select(
        "doc_id", strong.alias("strong"), F.coalesce("linked", F.array().cast(_SPAN)).alias("linked"),
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]))


def _near(parts: DataFrame, others: DataFrame) -> DataFrame:
    """Parts with one of ``others`` starting within ``SCOPE`` characters."""
    others = others.select(F.col("row").alias("r"), F.col("start").alias("s"), F.explode(
        F.array(F.col("place") - 1, F.col("place"), F.col("place") + 1)).alias("p"))
    return parts.join(others, (F.col("row") == F.col("r")) & (F.col("place") == F.col("p"))
                      & (F.abs(F.col("start") - F.col("s")) <= SCOPE), "left_semi").drop("place")


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans give one mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, span):
        kept = F.when(span["start"] >= state["at"],
                      F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))) \
            .otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("out"))

    return F.aggregate(F.array_sort(spans), start, step,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.lit(2**31 - 1))))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Secrets depend on the text alone, so rows get theirs by the text's digest: missing
    and repeated ids don't matter.  ``n_chars``, where there is one, is counted anew for
    changed texts; null texts stay null.
    """
    digest = F.md5(F.col("text").cast("binary"))
    spans = F.concat("strong", "linked")
    found = cut_lineage(find_secrets(docs.select(digest.alias("doc_id"), "text")).where(F.size(spans) > 0)
                        .select(F.col("doc_id").alias("_digest"), spans.alias("_spans")).dropDuplicates(["_digest"]))
    masked = join_small(docs, found, digest == F.col("_digest"), "left")
    changed = F.col("_spans").isNotNull()
    masked = masked.withColumn("text", F.when(changed, redacted(F.col("text"), F.col("_spans"), mask)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        count = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)
