"""Property tests: the cleaning of feed text agrees with a plain statement of
the rule on random text built from digits, underscores, signs, points and spaces."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlake.functions import cleaning as C

TEXT = st.one_of(st.none(), st.text(alphabet="0123456789_-. ", max_size=8))
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip(" ")
    if "_" in t:
        # Python reads '1_000' as a number; feed text with an underscore is not one.
        return None
    try:
        return float(t) if t and t == t.strip() else None
    except ValueError:
        return None


def _whole(value: float | None) -> int | None:
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    w = math.trunc(value)
    return w if INT_MIN <= w <= INT_MAX else None


def _expected_age(text):
    return None if text is None else _whole(_number(text.replace("_", "").replace("-", "")))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_age_scrub_and_number_reading_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(C.scrub_age("t").alias("age"), C.read_number("t").alias("num"),
                     C.whole_number(C.read_number("t")).alias("whole"),
                     C.read_number(C.replace_char("t", "_", "0")).alias("zeroed")).collect()
    for v, r in zip(values, rows):
        assert r["age"] == _expected_age(v), v
        n = _number(v)
        assert (r["num"] is None and n is None) or math.isclose(r["num"], n), v
        assert r["whole"] == _whole(n), v
        z = _number(None if v is None else v.replace("_", "0"))
        assert (r["zeroed"] is None and z is None) or math.isclose(r["zeroed"], z), v


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab ,", max_size=10)), min_size=100, max_size=100))
def test_list_length_counts_commas(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(C.list_length("t")).collect()]
    assert got == [None if v is None else v.count(",") + 1 for v in values]
