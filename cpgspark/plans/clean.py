"""Clean sales lines: the shared first step of every sales, market and member report.

Store systems load a line several times: exact repeats, and later versions
of the same (order_no, line_no) with changed quantity or status. A clean
line is the latest version of each line key (latest ``loaded_at``; ties:
larger ``qty``, then smaller ``status``), cancelled lines dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.operators.dedup import latest_per_key

LINE_KEY = ("order_no", "line_no")


# Columns that break the remaining ties between versions loaded at the same
# moment with equal qty and status, so the result never depends on file order;
# a value beats a null.
TIE_BREAK = ("product_id", "store_id", "member_id", "order_ts", "sku", "unit_price",
             "discount_amt", "line_amount", "currency", "pay_method", "source_file")


def version_order(columns=TIE_BREAK) -> tuple:
    """Latest first: later loaded_at, then larger qty, then smaller status."""
    return (F.col("loaded_at").desc(), F.col("qty").desc(), F.col("status").asc(),
            *[F.col(c).asc_nulls_last() for c in TIE_BREAK if c in columns])


def latest_lines(order_lines: DataFrame) -> DataFrame:
    """The latest version of every line key, cancelled versions included.

    Exact repeats tie on every column, so they collapse into one row here.
    """
    return latest_per_key(order_lines, LINE_KEY, version_order(order_lines.columns))


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """Latest versions without cancelled lines (returns stay, with negative qty)."""
    return latest_lines(order_lines).filter(F.col("status") != "cancelled")


def paid_lines(order_lines: DataFrame) -> DataFrame:
    return clean_lines(order_lines).filter(F.col("status") == "paid")


def member_paid_lines(order_lines: DataFrame) -> DataFrame:
    return paid_lines(order_lines).filter(F.col("member_id").isNotNull())


def with_store(lines: DataFrame, stores: DataFrame, *cols: str) -> DataFrame:
    """Left-join store attributes by store_id; unknown stores get nulls.

    The join is left to the optimizer: a store table small enough by
    measured size is broadcast, anything larger is shuffled, and adaptive
    skew handling splits the partition of a very busy store.
    """
    dim = stores.select("store_id", *cols)
    return lines.join(dim, "store_id", "left")


def with_product(lines: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Left-join product master attributes by product_id; unknown products get nulls."""
    dim = products.select("product_id", *cols)
    return lines.join(dim, "product_id", "left")
