"""Column profile on hand-made tables: an empty one and one with null and repeated rows."""

from __future__ import annotations

from cpgspark.plans.quality import profile_table


def test_empty_table_counts_zero(spark):
    rows = profile_table("t", spark.createDataFrame([], "a bigint, b string")).collect()
    assert [(r.column_name, r.rows, r.nulls, r.distinct, r.repeated_rows) for r in rows] == [
        ("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]


def test_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None), (None, None), (2, "x")], "a bigint, b string")
    got = {r.column_name: (r.rows, r.nulls, r.distinct, r.repeated_rows) for r in profile_table("t", df).collect()}
    assert got == {"a": (5, 2, 2, 2), "b": (5, 4, 1, 2)}


def test_rows_are_not_copied_once_per_column(spark):
    plan = profile_table("t", spark.range(9).selectExpr("id", "id % 2 as b", "id % 3 as c"))
    assert "Expand" not in plan._jdf.queryExecution().toString()
    assert [r.distinct for r in plan.orderBy("column_name").collect()] == [2, 3, 9]
