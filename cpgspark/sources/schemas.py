"""Declared schemas of the business tables as they arrive.

Jobs read with these instead of inferring, so a file with a drifted or
missing column fails fast (or yields nulls) rather than silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "stores": "store_id BIGINT, store_code STRING, store_name STRING, channel STRING, region STRING, "
    "city STRING, city_tier INT, opened_on DATE, closed_on DATE, distributor_code STRING, "
    "updated_at TIMESTAMP_NTZ",
    "product_master": "product_id BIGINT, sku STRING, barcode STRING, product_name STRING, brand STRING, "
    "manufacturer STRING, category STRING, pack_size DOUBLE, pack_unit STRING, list_price DECIMAL(18,2), "
    "status STRING, launch_date DATE, updated_at TIMESTAMP_NTZ",
    "intake_records": "record_id BIGINT, batch_id STRING, source STRING, received_at TIMESTAMP_NTZ, "
    "raw_sku STRING, raw_name STRING, raw_brand STRING, raw_category STRING, raw_size STRING, "
    "raw_price STRING, barcode STRING",
    "order_lines": "order_no STRING, line_no INT, order_ts TIMESTAMP_NTZ, store_id BIGINT, member_id BIGINT, "
    "product_id BIGINT, sku STRING, qty BIGINT, unit_price DECIMAL(18,2), discount_amt DECIMAL(18,2), "
    "line_amount DECIMAL(18,2), currency STRING, pay_method STRING, status STRING, "
    "loaded_at TIMESTAMP_NTZ, source_file STRING",
    "distributor_reports": "report_line_id BIGINT, distributor_code STRING, file_name STRING, row_no INT, "
    "report_month STRING, sale_date STRING, store_text STRING, sku_text STRING, product_text STRING, "
    "qty_text STRING, unit_text STRING, amount_text STRING, attrs STRING",
    "market_panel": "panel_row_id BIGINT, release_no INT, period DATE, market STRING, channel STRING, "
    "category STRING, brand STRING, manufacturer STRING, own_brand BOOLEAN, value_sales DECIMAL(18,2), "
    "volume_units BIGINT, numeric_distribution DOUBLE, weighted_distribution DOUBLE, "
    "released_at TIMESTAMP_NTZ",
    "unit_costs": "product_id BIGINT, valid_from DATE, unit_cost DECIMAL(18,4), currency STRING, "
    "source STRING, entered_at TIMESTAMP_NTZ",
    "expense_ledger": "entry_id BIGINT, posting_date DATE, period DATE, cost_center STRING, account STRING, "
    "region STRING, channel STRING, brand STRING, amount DECIMAL(18,2), currency STRING, "
    "reverses_entry_id BIGINT, memo STRING",
    "members": "member_id BIGINT, phone_hash STRING, nickname STRING, signup_at TIMESTAMP_NTZ, "
    "signup_store_id BIGINT, birth_year INT, gender STRING, city STRING, tier STRING, "
    "marketing_opt_in BOOLEAN, updated_at TIMESTAMP_NTZ",
    "app_events": "event_id BIGINT, device_id STRING, member_id BIGINT, session_id STRING, platform STRING, "
    "event_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, event_type STRING, product_id BIGINT, "
    "page STRING, props STRING",
    "survey_responses": "response_id BIGINT, survey_code STRING, member_id BIGINT, "
    "started_at TIMESTAMP_NTZ, submitted_at TIMESTAMP_NTZ, duration_s BIGINT, city STRING, "
    "age_text STRING, gender_text STRING, q_overall INT, q_value INT, q_quality INT, q_service INT, "
    "q_recommend INT, q_brands_aware STRING, q_channels STRING, q_open STRING",
    "survey_codebook": "question STRING, code STRING, label STRING, score INT, is_missing BOOLEAN",
}

TABLES = tuple(_DDL)


def schema_of(table: str) -> StructType:
    """The declared StructType of a business table."""
    return StructType.fromDDL(_DDL[table])


def all_text_schema(table: str) -> StructType:
    """The same columns, every one read as text (for raw file loads)."""
    return StructType.fromDDL(", ".join(f"{f.name} STRING" for f in schema_of(table).fields))
