-- Discount as a share of gross sales per brand and month.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), paid AS (SELECT * FROM latest WHERE status = 'paid' AND unit_price IS NOT NULL),
a AS (SELECT p.brand, CAST(date_trunc('month', l.order_ts) AS DATE) AS month,
             CAST(sum(l.qty * l.unit_price) AS DECIMAL(38,2)) AS gross,
             CAST(sum(l.discount_amt) AS DECIMAL(38,2)) AS discount,
             count(*) FILTER (WHERE l.discount_amt > 0) AS discounted_lines
      FROM paid l LEFT JOIN product_master p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT brand, month, gross, discount,
       CASE WHEN gross <> 0 THEN CAST(discount AS DOUBLE) / CAST(gross AS DOUBLE) END AS depth, discounted_lines
FROM a
