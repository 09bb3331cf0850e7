"""Numeric column expressions: rounding, safe correlation and form parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import trimmed

# Text accepted as a number in a form: optional sign, digits with an
# optional fraction, optional exponent; or nan / infinity in any case.
NUMBER_PATTERN = r"\A[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\z"


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half to even at `places` decimals, on its binary value.

    This is what NumPy's round does: scale, round to the nearest integer
    with ties to even, scale back. So 4.125 gives 4.12 and 1.225 gives 1.23.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson correlation that is NULL instead of failing.

    NULL for no rows, one row, or a constant column (zero variance).
    """
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        (F.count(F.lit(1)) > 1) & (denom > 0), F.covar_pop(x, y) / denom
    )


def parse_form_number(text: Column) -> Column:
    """Parse trimmed form text as a double; NULL when it is not a number."""
    t = trimmed(text)
    unsigned = F.regexp_replace(F.lower(t), "^[+-]", "")
    negative = t.startswith("-")
    special = F.when(unsigned == "nan", F.lit(float("nan"))).when(
        unsigned.isin("inf", "infinity"),
        F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
    )
    return F.when(
        t.rlike(NUMBER_PATTERN),
        F.coalesce(special, t.try_cast("double")),
    )


def parse_rating(text: Column) -> Column:
    """A submitted rating: the trimmed text exactly one of 1 to 5, else NULL."""
    t = trimmed(text)
    return F.when(t.isin("1", "2", "3", "4", "5"), t.cast("int"))
