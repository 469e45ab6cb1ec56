-- Latest version of every sales line with the rules it fails.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1)
SELECT l.order_no, l.line_no, l.order_ts, l.store_id, l.member_id, l.product_id, l.qty, l.line_amount, l.status,
       l.loaded_at,
       list_filter([
         CASE WHEN coalesce(l.line_amount <> l.qty * l.unit_price - l.discount_amt, true) THEN 'amount_mismatch' END,
         CASE WHEN l.unit_price IS NULL OR l.line_amount IS NULL THEN 'price_missing' END,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
         CASE WHEN s.store_id IS NULL THEN 'unknown_store' END], lambda v: v IS NOT NULL) AS failed_rules
FROM latest l
LEFT JOIN (SELECT DISTINCT product_id FROM product_master) p ON p.product_id = l.product_id
LEFT JOIN (SELECT DISTINCT store_id FROM stores) s ON s.store_id = l.store_id
