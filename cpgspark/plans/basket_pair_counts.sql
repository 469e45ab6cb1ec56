-- Product pairs in at least 20 baskets (distinct products of a paid order), with support and lift.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), basket AS (
  SELECT DISTINCT order_no, product_id FROM latest WHERE status = 'paid' AND product_id IS NOT NULL
), n AS (SELECT count(DISTINCT order_no)::DOUBLE AS baskets FROM basket),
item AS (SELECT product_id, count(*) AS n_with FROM basket GROUP BY 1),
pair AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
  FROM basket x JOIN basket y ON x.order_no = y.order_no AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.product_a, p.product_b, CAST(p.n_orders AS BIGINT) AS n_orders,
       p.n_orders / n.baskets AS support,
       (p.n_orders / n.baskets) / ((a.n_with / n.baskets) * (b.n_with / n.baskets)) AS lift
FROM pair p CROSS JOIN n
JOIN item a ON a.product_id = p.product_a
JOIN item b ON b.product_id = p.product_b
