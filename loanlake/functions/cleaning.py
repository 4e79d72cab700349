"""Cleaning of the customer feeds' text into typed values.

Text is read as a number through a double, so ``'4.0'`` becomes the int 4 and
unreadable text becomes NULL instead of failing the job (the session may run
with ANSI mode on, where a plain cast would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# A decimal number.  Casts alone also take suffixes ('12f'), hexadecimal numbers and 'NaN'.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_number(text: Column | str) -> Column:
    """Text as a double; NULL when it is not a decimal number.  Surrounding spaces are ignored."""
    t = F.trim(_c(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number(value: Column | str) -> Column:
    """The whole part of a double as int; NULL when it does not fit."""
    return _c(value).try_cast("int")


def delete_chars(text: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_c(text), chars, "")


def replace_char(text: Column | str, char: str, by: str) -> Column:
    """Replace every ``char`` with ``by``: ``'_'`` gives ``'0'``, ``'5_'`` gives ``'50'``."""
    return F.translate(_c(text), char, by)


def scrub_age(age: Column | str) -> Column:
    """Age text to int: delete every ``_`` and ``-``, read the number, keep its whole part.

    ``'34_'`` gives 34, ``'-532'`` gives 532, ``'n/a'`` gives NULL; no range check.
    """
    return whole_number(read_number(delete_chars(age, "_-")))


def floor_at_zero(value: Column | str) -> Column:
    """Negatives become 0; NULL stays NULL."""
    v = _c(value)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)


def list_length(text: Column | str) -> Column:
    """Number of comma-separated items: commas plus one; NULL for NULL."""
    t = _c(text)
    return (F.length(t) - F.length(F.translate(t, ",", ""))) + F.lit(1)


def repair_loan_count(num_of_loan: Column, type_of_loan: Column | str) -> Column:
    """A stated 0 is kept; anything else, NULL included, becomes the list length."""
    return F.when(num_of_loan == 0, F.lit(0)).otherwise(list_length(type_of_loan))


def normalise_id(value: Column | str) -> Column:
    """Surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_c(value), r"^\s+|\s+$", ""))


def strip_spaces(value: Column | str) -> Column:
    """Surrounding white space removed."""
    return F.regexp_replace(_c(value), r"^\s+|\s+$", "")


# A well-formed social security number: three digits, two digits, four digits.
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"

# A well-formed customer id: 'CID-' and eight upper-case hex digits.
CUSTOMER_ID_PATTERN = r"^CID-[0-9A-F]{8}$"


def well_formed_ssn(ssn: Column | str) -> Column:
    """The SSN without surrounding white space when it is well formed, else NULL."""
    s = strip_spaces(ssn)
    return F.when(s.rlike(SSN_PATTERN), s)


def normalise_name(name: Column | str) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased; NULL when empty."""
    n = F.lower(F.regexp_replace(strip_spaces(name), r"\s+", " "))
    return F.when(F.length(n) > 0, n)
