-- Members per month who are new, retained, reactivated or lapsed (2023-01 to 2024-12).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
mp AS (SELECT * FROM clean WHERE status = 'paid' AND member_id IS NOT NULL),
m AS (SELECT DISTINCT member_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM mp),
w AS (SELECT *, lag(month) OVER (PARTITION BY member_id ORDER BY month) AS prev,
                lead(month) OVER (PARTITION BY member_id ORDER BY month) AS next FROM m),
st AS (SELECT month, CASE WHEN prev IS NULL THEN 'new'
                          WHEN prev = month - INTERVAL 1 MONTH THEN 'retained' ELSE 'reactivated' END AS state FROM w
       UNION ALL
       SELECT CAST(month + INTERVAL 1 MONTH AS DATE), 'lapsed' FROM w
       WHERE next IS NULL OR next <> month + INTERVAL 1 MONTH)
SELECT month, state, count(*) AS members FROM st
WHERE month BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' GROUP BY 1, 2
