-- Members per category by their main brand in 2023 and in 2024.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
per AS (SELECT lower(trim(p.category)) AS category, l.member_id, year(l.order_ts) AS y, coalesce(p.brand, '(unknown)') AS brand,
               coalesce(sum(l.line_amount), 0) AS net
        FROM clean l JOIN product_master p ON p.product_id = l.product_id
        WHERE l.status = 'paid' AND l.member_id IS NOT NULL AND year(l.order_ts) IN (2023, 2024) GROUP BY ALL),
years AS (SELECT category, member_id, y, first(brand ORDER BY net DESC, brand) AS brand, sum(net) AS net FROM per GROUP BY ALL),
members AS (SELECT category, member_id, max(brand) FILTER (WHERE y = 2023) AS brand_2023, max(brand) FILTER (WHERE y = 2024) AS brand_2024,
                   coalesce(sum(net) FILTER (WHERE y = 2023), 0) AS net_2023, coalesce(sum(net) FILTER (WHERE y = 2024), 0) AS net_2024
            FROM years GROUP BY ALL)
SELECT category, brand_2023, brand_2024, count(*) AS members, sum(net_2023) AS net_2023, sum(net_2024) AS net_2024
FROM members GROUP BY ALL
