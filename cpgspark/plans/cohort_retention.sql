-- Active members, retention and net per first-purchase quarter and quarters since.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
mp AS (SELECT * FROM clean WHERE status = 'paid' AND member_id IS NOT NULL),
q AS (SELECT member_id, CAST(date_trunc('quarter', order_ts) AS DATE) AS quarter, sum(line_amount) AS net FROM mp GROUP BY 1, 2),
c AS (SELECT *, min(quarter) OVER (PARTITION BY member_id) AS cohort FROM q),
s AS (SELECT cohort, CAST(date_diff('month', cohort, quarter) / 3 AS INTEGER) AS quarters_since, member_id, net FROM c),
size AS (SELECT cohort, count(*) AS n FROM s WHERE quarters_since = 0 GROUP BY 1)
SELECT s.cohort, s.quarters_since, count(*) AS active, count(*) / any_value(size.n) AS retention,
       CAST(sum(s.net) AS DECIMAL(38,2)) AS net
FROM s JOIN size USING (cohort) GROUP BY 1, 2
