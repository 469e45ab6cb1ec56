"""Parsing of text fields into typed values; failures become null, never errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts seen in sell-out files, tried in this order.
REPORT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyy年MM月dd日", "dd.MM.yyyy")


def parse_date(c: Column, formats: Sequence[str] = REPORT_DATE_FORMATS) -> Column:
    """First format that parses the trimmed text, else null."""
    text = F.trim(c)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def parse_whole_number(c: Column) -> Column:
    """Quantity text such as ``12``, ``12.0`` or ``1,200`` as a bigint.

    Commas are removed; the number must have no fractional part, else null.
    """
    cleaned = F.regexp_replace(c, ",", "")
    as_dec = cleaned.try_cast("decimal(38,6)")
    whole = F.when(as_dec == F.floor(as_dec), as_dec)
    return whole.try_cast("bigint")


def parse_amount(c: Column, scale: int = 2) -> Column:
    """Money text such as ``¥1,234.50`` or ``1,234.50 元`` as decimal(18, scale)."""
    cleaned = F.regexp_replace(c, r"[¥元,\s]", "")
    return cleaned.try_cast(f"decimal(18,{scale})")
