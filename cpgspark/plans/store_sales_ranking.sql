-- Stores ranked by yearly net within their channel.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
per AS (SELECT s.channel, CAST(year(l.order_ts) AS INTEGER) AS year, l.store_id,
               CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS net
        FROM clean l JOIN stores s ON s.store_id = l.store_id GROUP BY 1, 2, 3)
SELECT channel, year, store_id, net,
       CAST(row_number() OVER (PARTITION BY channel, year ORDER BY net DESC NULLS LAST, store_id) AS INTEGER) AS rank,
       CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY channel, year) AS DOUBLE), 0) AS share
FROM per
