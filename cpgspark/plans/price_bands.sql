-- Quantity, net and value share per unit-price band, category and year.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
l AS (SELECT c.*, p.category FROM clean c LEFT JOIN product_master p ON p.product_id = c.product_id
      WHERE c.status = 'paid' AND c.line_amount IS NOT NULL AND c.qty > 0),
b AS (SELECT category, CAST(year(order_ts) AS INTEGER) AS year,
             CASE WHEN line_amount < qty * 10 THEN 'b1' WHEN line_amount < qty * 30 THEN 'b2'
                  WHEN line_amount < qty * 60 THEN 'b3' WHEN line_amount < qty * 120 THEN 'b4' ELSE 'b5' END AS band,
             qty, line_amount FROM l),
per AS (SELECT category, year, band, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(line_amount) AS DECIMAL(38,2)) AS net
        FROM b GROUP BY 1, 2, 3)
SELECT *, CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY category, year) AS DOUBLE), 0) AS value_share
FROM per
