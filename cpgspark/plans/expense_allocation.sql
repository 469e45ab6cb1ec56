-- Shared regional expenses split over brands by net, to the cent by largest remainder.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
rev AS (SELECT DISTINCT reverses_entry_id AS id FROM expense_ledger WHERE reverses_entry_id IS NOT NULL),
lc AS (SELECT min(entry_id) AS entry_id, period, account, region, channel, brand, amount
       FROM expense_ledger
       WHERE reverses_entry_id IS NULL AND entry_id NOT IN (SELECT id FROM rev)
       GROUP BY period, cost_center, account, region, channel, brand, amount, memo),
pools AS (SELECT region, period, sum(amount) AS amount FROM lc WHERE brand IS NULL GROUP BY 1, 2),
drv AS (SELECT s.region, CAST(date_trunc('month', l.order_ts) AS DATE) AS period, p.brand, sum(l.line_amount) AS d
        FROM clean l LEFT JOIN stores s ON s.store_id = l.store_id
        LEFT JOIN product_master p ON p.product_id = l.product_id
        WHERE p.brand IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(l.line_amount) > 0),
j AS (SELECT pl.region, pl.period, pl.amount, d.brand, d.d,
             CAST(round(abs(pl.amount) * 100) AS HUGEINT) AS cents, CAST(round(d.d * 1000000) AS HUGEINT) AS di
      FROM pools pl LEFT JOIN drv d ON d.region IS NOT DISTINCT FROM pl.region AND d.period = pl.period),
k AS (SELECT *, sum(di) OVER (PARTITION BY region, period) AS tot FROM j),
f AS (SELECT *, (cents * di) // tot AS fl, (cents * di) % tot AS rem FROM k),
g AS (SELECT *, cents - sum(fl) OVER (PARTITION BY region, period) AS left_over,
             row_number() OVER (PARTITION BY region, period ORDER BY rem DESC, brand) AS pos FROM f)
SELECT region, period, brand,
       CAST(CASE WHEN d IS NULL THEN amount
                 ELSE (CASE WHEN amount < 0 THEN -1 ELSE 1 END) * (fl + CASE WHEN pos <= left_over THEN 1 ELSE 0 END) / 100.0
            END AS DECIMAL(38,2)) AS allocated
FROM g
