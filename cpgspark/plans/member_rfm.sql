-- Recency, frequency and monetary values with equal-value five-point scores as of 2024-12-31.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
mp AS (SELECT * FROM clean WHERE status = 'paid' AND member_id IS NOT NULL),
per AS (SELECT member_id, CAST(DATE '2024-12-31' - max(CAST(order_ts AS DATE)) AS INTEGER) AS recency_days,
               count(DISTINCT order_no) AS frequency, CAST(sum(line_amount) AS DECIMAL(38,2)) AS monetary
        FROM mp GROUP BY 1),
n AS (SELECT count(*) AS n FROM per)
SELECT member_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n) AS INTEGER) AS m_score
FROM per, n
