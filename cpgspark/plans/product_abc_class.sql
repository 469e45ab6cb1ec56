-- Pareto ABC class of each product within its category.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
per AS (SELECT p.category, l.product_id, CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS net
        FROM clean l JOIN product_master p ON p.product_id = l.product_id GROUP BY 1, 2),
s AS (SELECT *, CAST(coalesce(sum(net) OVER (PARTITION BY category ORDER BY net DESC NULLS LAST, product_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
                / nullif(CAST(sum(net) OVER (PARTITION BY category) AS DOUBLE), 0) AS prior_share
      FROM per)
SELECT category, product_id, net, prior_share,
       CASE WHEN prior_share < 0.80 THEN 'A' WHEN prior_share < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM s
