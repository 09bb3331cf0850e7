"""Column expressions for review and catalogue text.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters that separate review tokens: space, tab, LF,
# vertical tab, form feed and CR (Java's \s without the Unicode flag).
TOKEN_SEPARATORS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_length(text: Column | str) -> Column:
    """Number of pieces when the text is split at every single space.

    Empty pieces count, so '' has length 1 and ' ' has length 2. NULL text
    has length 0, which keeps the review in any mean taken over it.
    """
    t = _col(text)
    return F.when(t.isNull(), F.lit(0)).otherwise(F.size(F.split(t, " ", -1)))


def review_tokens(text: Column | str) -> Column:
    """Lower-cased whitespace tokens of a review, as an array.

    NULL reads as ''. Text made only of whitespace has no tokens. Otherwise
    trailing whitespace is dropped and the text is split at each single
    separator, keeping empty pieces: '' gives [''] and ' a' gives ['', 'a'].
    Punctuation and non-ASCII spaces stay inside the tokens.
    """
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    trimmed = F.regexp_replace(t, TOKEN_SEPARATORS + r"+\z", "")
    return F.when(
        t.rlike(r"\A" + TOKEN_SEPARATORS + r"+\z"), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, TOKEN_SEPARATORS, -1))


def trimmed(text: Column | str) -> Column:
    """Form text without the white space around it (the token separators)."""
    return F.regexp_replace(_col(text), rf"\A{TOKEN_SEPARATORS}+|{TOKEN_SEPARATORS}+\z", "")


def fold_name(name: Column | str) -> Column:
    """User name as compared for uniqueness: lower-case, trailing spaces cut."""
    return F.lower(F.regexp_replace(_col(name), r" +\z", ""))


def split_words(text: Column | str, sep: str = " ") -> Column:
    """Split form text at a separator, dropping empty pieces, keeping order and repeats.

    NULL text gives an empty list.
    """
    parts = F.split(F.coalesce(_col(text), F.lit("")), _regex_quote(sep), -1)
    return F.filter(parts, lambda p: p != "")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def contains_ci(c: Column | str, needle: Column) -> Column:
    """Case-insensitive substring test; NULL values never match."""
    return F.coalesce(F.contains(F.lower(_col(c)), F.lower(needle)), F.lit(False))
