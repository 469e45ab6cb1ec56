-- One row per distinct submission of a product record.
SELECT arg_max(record_id, (received_at, record_id)) AS record_id, count(*) AS n_submissions,
       min(received_at) AS first_received
FROM intake_records
GROUP BY raw_sku, raw_name, raw_brand, raw_category, raw_size, raw_price, barcode
