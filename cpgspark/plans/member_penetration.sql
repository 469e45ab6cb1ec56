-- Brand penetration among a category's member buyers per year.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
l AS (SELECT c.*, p.category, p.brand, CAST(year(c.order_ts) AS INTEGER) AS year
      FROM clean c JOIN product_master p ON p.product_id = c.product_id
      WHERE c.status = 'paid' AND c.member_id IS NOT NULL),
per AS (SELECT category, year, brand, count(DISTINCT member_id) AS buyers, count(DISTINCT order_no) AS orders
        FROM l GROUP BY 1, 2, 3),
cat AS (SELECT category, year, count(DISTINCT member_id) AS n FROM l GROUP BY 1, 2)
SELECT per.category, per.year, per.brand, per.buyers, per.buyers / cat.n AS penetration,
       per.orders / per.buyers AS orders_per_buyer
FROM per JOIN cat USING (category, year)
