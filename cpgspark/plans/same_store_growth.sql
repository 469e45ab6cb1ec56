-- Growth per channel and month of 2024 over 2023, for stores open in both months and for all stores.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
sold AS (SELECT store_id, month(order_ts) AS m,
                coalesce(sum(line_amount) FILTER (WHERE year(order_ts) = 2024), 0) AS now,
                coalesce(sum(line_amount) FILTER (WHERE year(order_ts) = 2023), 0) AS before
         FROM clean GROUP BY ALL),
months AS (SELECT store_id, channel, m, coalesce(opened_on <= make_date(2023, m, 1)
                  AND (closed_on IS NULL OR closed_on > last_day(make_date(2024, m, 1))), false) AS comparable
           FROM stores, range(1, 13) t(m)),
per AS (SELECT channel, make_date(2024, m, 1) AS month, count(*) FILTER (WHERE comparable) AS comparable_stores,
               coalesce(sum(now) FILTER (WHERE comparable), 0) AS net, coalesce(sum(before) FILTER (WHERE comparable), 0) AS net_before,
               coalesce(sum(now), 0) AS all_now, coalesce(sum(before), 0) AS all_before
        FROM months LEFT JOIN sold USING (store_id, m) GROUP BY ALL)
SELECT channel, month, comparable_stores, net, net_before,
       CAST(net - net_before AS DOUBLE) / nullif(abs(CAST(net_before AS DOUBLE)), 0) AS growth,
       CAST(all_now - all_before AS DOUBLE) / nullif(abs(CAST(all_before AS DOUBLE)), 0) AS total_growth
FROM per
