"""Text normalization as Column expressions.

Full-width forms (U+FF01 to U+FF5E) map one to one onto printable ASCII
(U+0021 to U+007E); the ideographic space U+3000 becomes a plain space.
The translation table is built from those two code-point ranges.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_width(c: Column | str) -> Column:
    """Full-width letters, digits, signs and spaces to their ASCII forms."""
    return F.translate(_col(c), FULL_WIDTH, HALF_WIDTH)


def squash_spaces(c: Column | str) -> Column:
    """Every run of white space to a single space."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def null_if_in(c: Column, tokens: Iterable[str]) -> Column:
    """Null when the value is one of ``tokens`` (compared exactly)."""
    tokens = list(tokens)
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def norm_text(c: Column | str, null_tokens: Iterable[str] = ("",)) -> Column:
    """Fold width, collapse white space, trim and upper-case.

    Results equal to one of ``null_tokens`` (after normalization) become
    null. Applying it twice gives the same result as once.
    """
    out = F.upper(F.trim(squash_spaces(fold_width(c))))
    return null_if_in(out, null_tokens)


def norm_code(c: Column | str) -> Column:
    """Codes such as SKUs: fold width, drop all white space, upper-case; empty is null."""
    out = F.upper(F.regexp_replace(fold_width(c), r"\s+", ""))
    return null_if_in(out, [""])


def norm_label(c: Column | str) -> Column:
    """Trimmed, upper-cased text, empty as null (cities, brand keys)."""
    out = F.upper(F.trim(_col(c)))
    return null_if_in(out, [""])
