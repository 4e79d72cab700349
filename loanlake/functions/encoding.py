"""Feature encodings of the financials feed: credit-history months, ordinal
scales, one-hot flags and ratios.

Mappings are plain dictionaries so that a fixed text always gets the same code,
whatever the data holds (unlike an index learnt from the data).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Word before '_spent' in Payment_Behaviour, and its code.
SPENDING_SCALE = {"Low": 1, "High": 2}
# Word before '_value_payments' in Payment_Behaviour, and its code.
VALUE_PAYMENTS_SCALE = {"Small": 1, "Medium": 2, "Large": 3}
# Credit_Mix text and its code.
CREDIT_MIX_SCALE = {"Bad": 1, "Standard": 2, "Good": 3}


def code_of(text: Column | str, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Exact-match code of ``text`` from ``mapping``; ``default`` otherwise or for NULL."""
    t = _c(text)
    out = None
    for key, code in mapping.items():
        out = (F.when(t == key, F.lit(code)) if out is None
               else out.when(t == key, F.lit(code)))
    return out.otherwise(F.lit(default)).cast("int")


def word_before(text: Column | str, words: Mapping[str, int], suffix: str) -> Column:
    """Code of the word of ``words`` found just before ``suffix`` anywhere in ``text``."""
    alternatives = "|".join(words)
    found = F.regexp_extract(_c(text), f"({alternatives}){suffix}", 1)
    return code_of(found, words)


def spending_scale(payment_behaviour: Column | str = "Payment_Behaviour") -> Column:
    return word_before(payment_behaviour, SPENDING_SCALE, "_spent")


def value_payments_scale(payment_behaviour: Column | str = "Payment_Behaviour") -> Column:
    return word_before(payment_behaviour, VALUE_PAYMENTS_SCALE, "_value_payments")


def credit_mix_scale(credit_mix: Column | str = "Credit_Mix") -> Column:
    return code_of(credit_mix, CREDIT_MIX_SCALE)


def is_exactly(text: Column | str, value: str) -> Column:
    """1 when ``text`` equals ``value`` exactly, else 0 (NULL included)."""
    return _c(text).eqNullSafe(F.lit(value)).cast("int")


def duration_part(text: Column | str, unit: str) -> Column:
    """The digits just before `` <unit>`` (case and plural matter); NULL when absent."""
    return F.regexp_extract(_c(text), rf"(\d+) {unit}", 1).try_cast("int")


def history_months(years: Column, months: Column) -> Column:
    """12 × years + months; NULL when either part is absent or the total does not fit."""
    return (years.cast("long") * 12 + months.cast("long")).try_cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / (denominator + 1)`` in double; 0 when undefined (NULL, NaN or /0)."""
    r = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double") + F.lit(1.0))
    return F.coalesce(F.nanvl(r, F.lit(None).cast("double")), F.lit(0.0))
