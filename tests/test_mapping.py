"""A later report adds to the stored mapping, and one that comes again changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cpgspark.plans.mapping import distributor_product_mapping
from cpgspark.reference import reference_sql
from cpgspark.sources.tables import Tables
from tests.compare import assert_same
from tests.conftest import duck_for


def test_reports_in_several_deliveries(spark, odd_dir):
    t = Tables(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="mapping-")
    later = F.crc32("file_name") % 3 == 0
    for reports in (t.distributor_reports.where(~later), t.distributor_reports.where(later), t.distributor_reports.where(later)):
        mapping = distributor_product_mapping(reports, t.product_master, target)
    assert_same(mapping, duck_for(odd_dir), reference_sql("distributor_product_mapping"))
    queue = spark.read.parquet(f"{target}/review").where("n_lines is not null")
    assert queue.count() == mapping.where("match_status != 'matched'").count() > 0
    assert mapping.agg(F.sum("n_lines")).first()[0] == t.distributor_reports.select("report_line_id").distinct().count()
