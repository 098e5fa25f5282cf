"""Text column expressions: description tokens and token-set similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: ColumnOrName) -> Column:
    """Tokens of a text after lower-casing, with repeats, in order; null for null text."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN_PATTERN), 0)


def token_set(text: ColumnOrName) -> Column:
    """Distinct tokens of a text, sorted, so equal sets give equal arrays."""
    return F.array_sort(F.array_distinct(tokens(text)))


def token_cosine(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``|A and B| / sqrt(|A| * |B|)`` of two token sets; null when either is empty.

    Arguments are token-set arrays (see :func:`token_set`).
    """
    a, b = _c(a), _c(b)
    inter = F.size(F.array_intersect(a, b)).cast("double")
    denom = F.sqrt(F.size(a).cast("double") * F.size(b).cast("double"))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), inter / denom)


def trim_fold(c: ColumnOrName) -> Column:
    """A label without white space of any kind around it, in lower case, for comparing dirty labels."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))
