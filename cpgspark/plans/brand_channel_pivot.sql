-- Net per brand with one column per store channel.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled')
SELECT p.brand,
  CAST(coalesce(sum(CASE WHEN s.channel = 'Hypermarket' THEN l.line_amount END), 0) AS DECIMAL(38,2)) AS hypermarket,
  CAST(coalesce(sum(CASE WHEN s.channel = 'Supermarket' THEN l.line_amount END), 0) AS DECIMAL(38,2)) AS supermarket,
  CAST(coalesce(sum(CASE WHEN s.channel = 'Convenience' THEN l.line_amount END), 0) AS DECIMAL(38,2)) AS convenience,
  CAST(coalesce(sum(CASE WHEN s.channel = 'Online' THEN l.line_amount END), 0) AS DECIMAL(38,2)) AS online,
  CAST(coalesce(sum(CASE WHEN s.channel = 'Pharmacy' THEN l.line_amount END), 0) AS DECIMAL(38,2)) AS pharmacy,
  CAST(coalesce(sum(CASE WHEN s.channel = 'Wholesale' THEN l.line_amount END), 0) AS DECIMAL(38,2)) AS wholesale
FROM clean l
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN product_master p ON p.product_id = l.product_id
GROUP BY 1
