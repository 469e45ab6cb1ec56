-- Hourly net per store from lines loaded at most 48 hours after the end of their hour.
WITH acc AS (SELECT *, date_trunc('hour', order_ts) AS hour FROM order_lines
             WHERE loaded_at <= date_trunc('hour', order_ts) + INTERVAL 49 HOUR),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM acc) WHERE rn = 1)
SELECT store_id, hour, count(*) AS n_lines, CAST(sum(line_amount) AS DECIMAL(38,2)) AS net
FROM latest WHERE status <> 'cancelled' GROUP BY 1, 2
