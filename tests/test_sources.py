"""Extract readers: exact round trips through CSV and JSON lines, and kept corrupt rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cpgspark.sources.files import CORRUPT, read_extract
from cpgspark.sources.schemas import schema_of
from cpgspark.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _empty_as_null(df):
    # CSV writes an empty string and a null the same way
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select([F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in df.columns])


def test_csv_and_json_round_trip_of_a_table(spark, odd_dir):
    table = read_table(spark, odd_dir, "distributor_reports")
    schema = schema_of("distributor_reports")
    out = tempfile.mkdtemp(prefix="cpgspark-extract-")
    # the CSV writer trims text unless told not to; extracts keep it as delivered
    table.write.mode("overwrite").options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(os.path.join(out, "csv"))
    table.write.mode("overwrite").json(os.path.join(out, "json"))
    want = _rows(table)
    for fmt in ("csv", "json"):
        back = read_extract(spark, os.path.join(out, fmt), fmt, schema)
        assert back.columns == schema.fieldNames() + [CORRUPT]
        got = back.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
        if fmt == "csv":
            assert _rows(_empty_as_null(got)) == _rows(_empty_as_null(table))
        else:
            assert _rows(got) == want
    pq = read_extract(spark, os.path.join(odd_dir, "distributor_reports.parquet"), "parquet", schema)
    assert _rows(pq) == want


def test_malformed_text_rows_are_kept(spark):
    out = tempfile.mkdtemp(prefix="cpgspark-extract-")
    # made-up extract lines for the test; the third and fifth do not fit the schema
    with open(os.path.join(out, "a.csv"), "w", encoding="utf-8") as f:
        f.write("store_id,qty,note\n1,5,ok\n2,7,全角\nthree,4,bad id\n4,,empty qty\n5,6,x,extra\n")
    with open(os.path.join(out, "a.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"store_id": 1, "qty": 5, "note": "ok"}\n{"store_id": 2, "qty": 7\n{"store_id": 3, "note": null}\n')
    schema = StructType.fromDDL("store_id BIGINT, qty BIGINT, note STRING")
    csv = {r.store_id: r for r in read_extract(spark, os.path.join(out, "a.csv"), "csv", schema).collect() if r.store_id}
    bad_csv = [r for r in read_extract(spark, os.path.join(out, "a.csv"), "csv", schema).collect() if r[CORRUPT]]
    assert set(csv) == {1, 2, 4, 5}
    assert csv[2].note == "全角" and csv[4].qty is None and csv[4][CORRUPT] is None
    assert {r[CORRUPT] for r in bad_csv} == {"three,4,bad id", "5,6,x,extra"}
    js = read_extract(spark, os.path.join(out, "a.jsonl"), "json", schema).collect()
    assert len(js) == 3
    assert [r.store_id for r in js if r[CORRUPT] is None] == [1, 3]
    assert [r[CORRUPT] for r in js if r[CORRUPT] is not None] == ['{"store_id": 2, "qty": 7']
