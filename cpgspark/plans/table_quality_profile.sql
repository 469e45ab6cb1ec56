-- Rows, nulls, distinct values and repeated rows per column of every table.
SELECT 'stores' AS table_name, 'store_id' AS column_name, count(*) AS rows, count(*) - count("store_id") AS nulls,
       count(DISTINCT "store_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'store_code' AS column_name, count(*) AS rows, count(*) - count("store_code") AS nulls,
       count(DISTINCT "store_code") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'store_name' AS column_name, count(*) AS rows, count(*) - count("store_name") AS nulls,
       count(DISTINCT "store_name") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'channel' AS column_name, count(*) AS rows, count(*) - count("channel") AS nulls,
       count(DISTINCT "channel") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) - count("region") AS nulls,
       count(DISTINCT "region") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count("city") AS nulls,
       count(DISTINCT "city") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'city_tier' AS column_name, count(*) AS rows, count(*) - count("city_tier") AS nulls,
       count(DISTINCT "city_tier") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'opened_on' AS column_name, count(*) AS rows, count(*) - count("opened_on") AS nulls,
       count(DISTINCT "opened_on") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'closed_on' AS column_name, count(*) AS rows, count(*) - count("closed_on") AS nulls,
       count(DISTINCT "closed_on") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'distributor_code' AS column_name, count(*) AS rows, count(*) - count("distributor_code") AS nulls,
       count(DISTINCT "distributor_code") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count("updated_at") AS nulls,
       count(DISTINCT "updated_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS repeated_rows
FROM stores
UNION ALL
SELECT 'product_master' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count("product_id") AS nulls,
       count(DISTINCT "product_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'sku' AS column_name, count(*) AS rows, count(*) - count("sku") AS nulls,
       count(DISTINCT "sku") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'barcode' AS column_name, count(*) AS rows, count(*) - count("barcode") AS nulls,
       count(DISTINCT "barcode") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'product_name' AS column_name, count(*) AS rows, count(*) - count("product_name") AS nulls,
       count(DISTINCT "product_name") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'brand' AS column_name, count(*) AS rows, count(*) - count("brand") AS nulls,
       count(DISTINCT "brand") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'manufacturer' AS column_name, count(*) AS rows, count(*) - count("manufacturer") AS nulls,
       count(DISTINCT "manufacturer") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count("category") AS nulls,
       count(DISTINCT "category") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'pack_size' AS column_name, count(*) AS rows, count(*) - count("pack_size") AS nulls,
       count(DISTINCT "pack_size") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'pack_unit' AS column_name, count(*) AS rows, count(*) - count("pack_unit") AS nulls,
       count(DISTINCT "pack_unit") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'list_price' AS column_name, count(*) AS rows, count(*) - count("list_price") AS nulls,
       count(DISTINCT "list_price") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS nulls,
       count(DISTINCT "status") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'launch_date' AS column_name, count(*) AS rows, count(*) - count("launch_date") AS nulls,
       count(DISTINCT "launch_date") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count("updated_at") AS nulls,
       count(DISTINCT "updated_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS repeated_rows
FROM product_master
UNION ALL
SELECT 'intake_records' AS table_name, 'record_id' AS column_name, count(*) AS rows, count(*) - count("record_id") AS nulls,
       count(DISTINCT "record_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count("batch_id") AS nulls,
       count(DISTINCT "batch_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) - count("source") AS nulls,
       count(DISTINCT "source") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) - count("received_at") AS nulls,
       count(DISTINCT "received_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'raw_sku' AS column_name, count(*) AS rows, count(*) - count("raw_sku") AS nulls,
       count(DISTINCT "raw_sku") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'raw_name' AS column_name, count(*) AS rows, count(*) - count("raw_name") AS nulls,
       count(DISTINCT "raw_name") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'raw_brand' AS column_name, count(*) AS rows, count(*) - count("raw_brand") AS nulls,
       count(DISTINCT "raw_brand") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'raw_category' AS column_name, count(*) AS rows, count(*) - count("raw_category") AS nulls,
       count(DISTINCT "raw_category") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'raw_size' AS column_name, count(*) AS rows, count(*) - count("raw_size") AS nulls,
       count(DISTINCT "raw_size") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'raw_price' AS column_name, count(*) AS rows, count(*) - count("raw_price") AS nulls,
       count(DISTINCT "raw_price") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'intake_records' AS table_name, 'barcode' AS column_name, count(*) AS rows, count(*) - count("barcode") AS nulls,
       count(DISTINCT "barcode") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_records)) AS repeated_rows
FROM intake_records
UNION ALL
SELECT 'order_lines' AS table_name, 'order_no' AS column_name, count(*) AS rows, count(*) - count("order_no") AS nulls,
       count(DISTINCT "order_no") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'line_no' AS column_name, count(*) AS rows, count(*) - count("line_no") AS nulls,
       count(DISTINCT "line_no") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_ts' AS column_name, count(*) AS rows, count(*) - count("order_ts") AS nulls,
       count(DISTINCT "order_ts") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'store_id' AS column_name, count(*) AS rows, count(*) - count("store_id") AS nulls,
       count(DISTINCT "store_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count("member_id") AS nulls,
       count(DISTINCT "member_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count("product_id") AS nulls,
       count(DISTINCT "product_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'sku' AS column_name, count(*) AS rows, count(*) - count("sku") AS nulls,
       count(DISTINCT "sku") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'qty' AS column_name, count(*) AS rows, count(*) - count("qty") AS nulls,
       count(DISTINCT "qty") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) AS rows, count(*) - count("unit_price") AS nulls,
       count(DISTINCT "unit_price") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_amt' AS column_name, count(*) AS rows, count(*) - count("discount_amt") AS nulls,
       count(DISTINCT "discount_amt") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'line_amount' AS column_name, count(*) AS rows, count(*) - count("line_amount") AS nulls,
       count(DISTINCT "line_amount") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) - count("currency") AS nulls,
       count(DISTINCT "currency") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'pay_method' AS column_name, count(*) AS rows, count(*) - count("pay_method") AS nulls,
       count(DISTINCT "pay_method") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS nulls,
       count(DISTINCT "status") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(*) - count("loaded_at") AS nulls,
       count(DISTINCT "loaded_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) - count("source_file") AS nulls,
       count(DISTINCT "source_file") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines
UNION ALL
SELECT 'distributor_reports' AS table_name, 'report_line_id' AS column_name, count(*) AS rows, count(*) - count("report_line_id") AS nulls,
       count(DISTINCT "report_line_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'distributor_code' AS column_name, count(*) AS rows, count(*) - count("distributor_code") AS nulls,
       count(DISTINCT "distributor_code") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'file_name' AS column_name, count(*) AS rows, count(*) - count("file_name") AS nulls,
       count(DISTINCT "file_name") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count("row_no") AS nulls,
       count(DISTINCT "row_no") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'report_month' AS column_name, count(*) AS rows, count(*) - count("report_month") AS nulls,
       count(DISTINCT "report_month") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'sale_date' AS column_name, count(*) AS rows, count(*) - count("sale_date") AS nulls,
       count(DISTINCT "sale_date") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'store_text' AS column_name, count(*) AS rows, count(*) - count("store_text") AS nulls,
       count(DISTINCT "store_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'sku_text' AS column_name, count(*) AS rows, count(*) - count("sku_text") AS nulls,
       count(DISTINCT "sku_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'product_text' AS column_name, count(*) AS rows, count(*) - count("product_text") AS nulls,
       count(DISTINCT "product_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'qty_text' AS column_name, count(*) AS rows, count(*) - count("qty_text") AS nulls,
       count(DISTINCT "qty_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'unit_text' AS column_name, count(*) AS rows, count(*) - count("unit_text") AS nulls,
       count(DISTINCT "unit_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'amount_text' AS column_name, count(*) AS rows, count(*) - count("amount_text") AS nulls,
       count(DISTINCT "amount_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'distributor_reports' AS table_name, 'attrs' AS column_name, count(*) AS rows, count(*) - count("attrs") AS nulls,
       count(DISTINCT "attrs") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_reports)) AS repeated_rows
FROM distributor_reports
UNION ALL
SELECT 'market_panel' AS table_name, 'panel_row_id' AS column_name, count(*) AS rows, count(*) - count("panel_row_id") AS nulls,
       count(DISTINCT "panel_row_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'release_no' AS column_name, count(*) AS rows, count(*) - count("release_no") AS nulls,
       count(DISTINCT "release_no") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'period' AS column_name, count(*) AS rows, count(*) - count("period") AS nulls,
       count(DISTINCT "period") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls,
       count(DISTINCT "market") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'channel' AS column_name, count(*) AS rows, count(*) - count("channel") AS nulls,
       count(DISTINCT "channel") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count("category") AS nulls,
       count(DISTINCT "category") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'brand' AS column_name, count(*) AS rows, count(*) - count("brand") AS nulls,
       count(DISTINCT "brand") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'manufacturer' AS column_name, count(*) AS rows, count(*) - count("manufacturer") AS nulls,
       count(DISTINCT "manufacturer") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'own_brand' AS column_name, count(*) AS rows, count(*) - count("own_brand") AS nulls,
       count(DISTINCT "own_brand") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'value_sales' AS column_name, count(*) AS rows, count(*) - count("value_sales") AS nulls,
       count(DISTINCT "value_sales") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'volume_units' AS column_name, count(*) AS rows, count(*) - count("volume_units") AS nulls,
       count(DISTINCT "volume_units") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'numeric_distribution' AS column_name, count(*) AS rows, count(*) - count("numeric_distribution") AS nulls,
       count(DISTINCT "numeric_distribution") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'weighted_distribution' AS column_name, count(*) AS rows, count(*) - count("weighted_distribution") AS nulls,
       count(DISTINCT "weighted_distribution") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'market_panel' AS table_name, 'released_at' AS column_name, count(*) AS rows, count(*) - count("released_at") AS nulls,
       count(DISTINCT "released_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_panel)) AS repeated_rows
FROM market_panel
UNION ALL
SELECT 'unit_costs' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count("product_id") AS nulls,
       count(DISTINCT "product_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_costs)) AS repeated_rows
FROM unit_costs
UNION ALL
SELECT 'unit_costs' AS table_name, 'valid_from' AS column_name, count(*) AS rows, count(*) - count("valid_from") AS nulls,
       count(DISTINCT "valid_from") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_costs)) AS repeated_rows
FROM unit_costs
UNION ALL
SELECT 'unit_costs' AS table_name, 'unit_cost' AS column_name, count(*) AS rows, count(*) - count("unit_cost") AS nulls,
       count(DISTINCT "unit_cost") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_costs)) AS repeated_rows
FROM unit_costs
UNION ALL
SELECT 'unit_costs' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) - count("currency") AS nulls,
       count(DISTINCT "currency") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_costs)) AS repeated_rows
FROM unit_costs
UNION ALL
SELECT 'unit_costs' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) - count("source") AS nulls,
       count(DISTINCT "source") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_costs)) AS repeated_rows
FROM unit_costs
UNION ALL
SELECT 'unit_costs' AS table_name, 'entered_at' AS column_name, count(*) AS rows, count(*) - count("entered_at") AS nulls,
       count(DISTINCT "entered_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_costs)) AS repeated_rows
FROM unit_costs
UNION ALL
SELECT 'expense_ledger' AS table_name, 'entry_id' AS column_name, count(*) AS rows, count(*) - count("entry_id") AS nulls,
       count(DISTINCT "entry_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'posting_date' AS column_name, count(*) AS rows, count(*) - count("posting_date") AS nulls,
       count(DISTINCT "posting_date") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'period' AS column_name, count(*) AS rows, count(*) - count("period") AS nulls,
       count(DISTINCT "period") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'cost_center' AS column_name, count(*) AS rows, count(*) - count("cost_center") AS nulls,
       count(DISTINCT "cost_center") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'account' AS column_name, count(*) AS rows, count(*) - count("account") AS nulls,
       count(DISTINCT "account") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) - count("region") AS nulls,
       count(DISTINCT "region") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'channel' AS column_name, count(*) AS rows, count(*) - count("channel") AS nulls,
       count(DISTINCT "channel") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'brand' AS column_name, count(*) AS rows, count(*) - count("brand") AS nulls,
       count(DISTINCT "brand") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) - count("amount") AS nulls,
       count(DISTINCT "amount") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) - count("currency") AS nulls,
       count(DISTINCT "currency") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'reverses_entry_id' AS column_name, count(*) AS rows, count(*) - count("reverses_entry_id") AS nulls,
       count(DISTINCT "reverses_entry_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'expense_ledger' AS table_name, 'memo' AS column_name, count(*) AS rows, count(*) - count("memo") AS nulls,
       count(DISTINCT "memo") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_ledger)) AS repeated_rows
FROM expense_ledger
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count("member_id") AS nulls,
       count(DISTINCT "member_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'phone_hash' AS column_name, count(*) AS rows, count(*) - count("phone_hash") AS nulls,
       count(DISTINCT "phone_hash") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'nickname' AS column_name, count(*) AS rows, count(*) - count("nickname") AS nulls,
       count(DISTINCT "nickname") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'signup_at' AS column_name, count(*) AS rows, count(*) - count("signup_at") AS nulls,
       count(DISTINCT "signup_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'signup_store_id' AS column_name, count(*) AS rows, count(*) - count("signup_store_id") AS nulls,
       count(DISTINCT "signup_store_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'birth_year' AS column_name, count(*) AS rows, count(*) - count("birth_year") AS nulls,
       count(DISTINCT "birth_year") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) - count("gender") AS nulls,
       count(DISTINCT "gender") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count("city") AS nulls,
       count(DISTINCT "city") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'tier' AS column_name, count(*) AS rows, count(*) - count("tier") AS nulls,
       count(DISTINCT "tier") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'marketing_opt_in' AS column_name, count(*) AS rows, count(*) - count("marketing_opt_in") AS nulls,
       count(DISTINCT "marketing_opt_in") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'members' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count("updated_at") AS nulls,
       count(DISTINCT "updated_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows
FROM members
UNION ALL
SELECT 'app_events' AS table_name, 'event_id' AS column_name, count(*) AS rows, count(*) - count("event_id") AS nulls,
       count(DISTINCT "event_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'device_id' AS column_name, count(*) AS rows, count(*) - count("device_id") AS nulls,
       count(DISTINCT "device_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count("member_id") AS nulls,
       count(DISTINCT "member_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'session_id' AS column_name, count(*) AS rows, count(*) - count("session_id") AS nulls,
       count(DISTINCT "session_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'platform' AS column_name, count(*) AS rows, count(*) - count("platform") AS nulls,
       count(DISTINCT "platform") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'event_ts' AS column_name, count(*) AS rows, count(*) - count("event_ts") AS nulls,
       count(DISTINCT "event_ts") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) - count("received_at") AS nulls,
       count(DISTINCT "received_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'event_type' AS column_name, count(*) AS rows, count(*) - count("event_type") AS nulls,
       count(DISTINCT "event_type") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count("product_id") AS nulls,
       count(DISTINCT "product_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'page' AS column_name, count(*) AS rows, count(*) - count("page") AS nulls,
       count(DISTINCT "page") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'props' AS column_name, count(*) AS rows, count(*) - count("props") AS nulls,
       count(DISTINCT "props") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated_rows
FROM app_events
UNION ALL
SELECT 'survey_responses' AS table_name, 'response_id' AS column_name, count(*) AS rows, count(*) - count("response_id") AS nulls,
       count(DISTINCT "response_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'survey_code' AS column_name, count(*) AS rows, count(*) - count("survey_code") AS nulls,
       count(DISTINCT "survey_code") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count("member_id") AS nulls,
       count(DISTINCT "member_id") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'started_at' AS column_name, count(*) AS rows, count(*) - count("started_at") AS nulls,
       count(DISTINCT "started_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'submitted_at' AS column_name, count(*) AS rows, count(*) - count("submitted_at") AS nulls,
       count(DISTINCT "submitted_at") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'duration_s' AS column_name, count(*) AS rows, count(*) - count("duration_s") AS nulls,
       count(DISTINCT "duration_s") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count("city") AS nulls,
       count(DISTINCT "city") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'age_text' AS column_name, count(*) AS rows, count(*) - count("age_text") AS nulls,
       count(DISTINCT "age_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'gender_text' AS column_name, count(*) AS rows, count(*) - count("gender_text") AS nulls,
       count(DISTINCT "gender_text") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_overall' AS column_name, count(*) AS rows, count(*) - count("q_overall") AS nulls,
       count(DISTINCT "q_overall") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_value' AS column_name, count(*) AS rows, count(*) - count("q_value") AS nulls,
       count(DISTINCT "q_value") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_quality' AS column_name, count(*) AS rows, count(*) - count("q_quality") AS nulls,
       count(DISTINCT "q_quality") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_service' AS column_name, count(*) AS rows, count(*) - count("q_service") AS nulls,
       count(DISTINCT "q_service") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_recommend' AS column_name, count(*) AS rows, count(*) - count("q_recommend") AS nulls,
       count(DISTINCT "q_recommend") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_brands_aware' AS column_name, count(*) AS rows, count(*) - count("q_brands_aware") AS nulls,
       count(DISTINCT "q_brands_aware") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_channels' AS column_name, count(*) AS rows, count(*) - count("q_channels") AS nulls,
       count(DISTINCT "q_channels") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'q_open' AS column_name, count(*) AS rows, count(*) - count("q_open") AS nulls,
       count(DISTINCT "q_open") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows
FROM survey_responses
UNION ALL
SELECT 'survey_codebook' AS table_name, 'question' AS column_name, count(*) AS rows, count(*) - count("question") AS nulls,
       count(DISTINCT "question") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_codebook)) AS repeated_rows
FROM survey_codebook
UNION ALL
SELECT 'survey_codebook' AS table_name, 'code' AS column_name, count(*) AS rows, count(*) - count("code") AS nulls,
       count(DISTINCT "code") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_codebook)) AS repeated_rows
FROM survey_codebook
UNION ALL
SELECT 'survey_codebook' AS table_name, 'label' AS column_name, count(*) AS rows, count(*) - count("label") AS nulls,
       count(DISTINCT "label") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_codebook)) AS repeated_rows
FROM survey_codebook
UNION ALL
SELECT 'survey_codebook' AS table_name, 'score' AS column_name, count(*) AS rows, count(*) - count("score") AS nulls,
       count(DISTINCT "score") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_codebook)) AS repeated_rows
FROM survey_codebook
UNION ALL
SELECT 'survey_codebook' AS table_name, 'is_missing' AS column_name, count(*) AS rows, count(*) - count("is_missing") AS nulls,
       count(DISTINCT "is_missing") AS "distinct", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_codebook)) AS repeated_rows
FROM survey_codebook
