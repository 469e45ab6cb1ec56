-- Year-to-date and trailing three-month net per brand over a zero-filled 2023-2024 calendar.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
lb AS (SELECT p.brand, l.* FROM clean l LEFT JOIN product_master p ON p.product_id = l.product_id),
m AS (SELECT brand, CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(line_amount) AS net FROM lb GROUP BY 1, 2),
cal AS (SELECT b.brand, CAST(g.month AS DATE) AS month
        FROM (SELECT DISTINCT brand FROM lb) b,
             generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(month)),
f AS (SELECT c.brand, c.month, CAST(coalesce(m.net, 0) AS DECIMAL(38,2)) AS net
      FROM cal c LEFT JOIN m ON m.brand IS NOT DISTINCT FROM c.brand AND m.month = c.month)
SELECT brand, month, net,
       CAST(sum(net) OVER (PARTITION BY brand, year(month) ORDER BY month) AS DECIMAL(38,2)) AS ytd,
       CAST(CASE WHEN row_number() OVER (PARTITION BY brand ORDER BY month) >= 3
            THEN sum(net) OVER (PARTITION BY brand ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END
            AS DECIMAL(38,2)) AS trailing_3
FROM f
