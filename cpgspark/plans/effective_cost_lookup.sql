-- Unit cost in force on each clean line's order date.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
cd AS (SELECT product_id, valid_from, count(DISTINCT unit_cost) AS n, min(unit_cost) AS c
       FROM unit_costs WHERE unit_cost IS NOT NULL GROUP BY 1, 2),
in_force AS (SELECT l.order_no, l.line_no, max(cd.valid_from) AS vf
         FROM clean l JOIN cd ON cd.product_id = l.product_id AND cd.valid_from <= CAST(l.order_ts AS DATE)
         GROUP BY 1, 2),
ec AS (SELECT l.*, CASE WHEN cd.n = 1 THEN 'matched' WHEN cd.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status,
              CASE WHEN cd.n = 1 THEN cd.c END AS unit_cost
       FROM clean l LEFT JOIN in_force a ON a.order_no = l.order_no AND a.line_no = l.line_no
       LEFT JOIN cd ON cd.product_id = l.product_id AND cd.valid_from = a.vf)
SELECT order_no, line_no, product_id, match_status, CAST(unit_cost AS DECIMAL(18,4)) AS unit_cost FROM ec
