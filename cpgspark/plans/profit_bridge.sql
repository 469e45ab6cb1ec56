-- Profit change 2023 to 2024 per category split into volume, mix, price, cost, new and lost effects.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
cd AS (SELECT product_id, valid_from, count(DISTINCT unit_cost) AS n, min(unit_cost) AS c
       FROM unit_costs WHERE unit_cost IS NOT NULL GROUP BY 1, 2),
in_force AS (SELECT l.order_no, l.line_no, max(cd.valid_from) AS vf
         FROM clean l JOIN cd ON cd.product_id = l.product_id AND cd.valid_from <= CAST(l.order_ts AS DATE)
         GROUP BY 1, 2),
ec AS (SELECT l.*, CASE WHEN cd.n = 1 THEN 'matched' WHEN cd.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status,
              CASE WHEN cd.n = 1 THEN cd.c END AS unit_cost
       FROM clean l LEFT JOIN in_force a ON a.order_no = l.order_no AND a.line_no = l.line_no
       LEFT JOIN cd ON cd.product_id = l.product_id AND cd.valid_from = a.vf),
l AS (SELECT ec.*, p.category, CAST(year(ec.order_ts) AS INTEGER) AS year, ec.qty * ec.unit_cost AS cost
      FROM ec LEFT JOIN product_master p ON p.product_id = ec.product_id
      WHERE ec.line_amount IS NOT NULL AND ec.match_status = 'matched' AND year(ec.order_ts) IN (2023, 2024)),
prof AS (SELECT category, CAST(sum(line_amount - cost) FILTER (WHERE year = 2023) AS DOUBLE) AS p0,
                CAST(sum(line_amount - cost) FILTER (WHERE year = 2024) AS DOUBLE) AS p1 FROM l GROUP BY 1),
per AS (SELECT category, product_id, year, sum(qty) AS q, sum(line_amount) AS net, sum(cost) AS cost
        FROM l GROUP BY 1, 2, 3 HAVING sum(qty) > 0),
s0 AS (SELECT category, product_id, CAST(q AS DOUBLE) AS q0, CAST(net AS DOUBLE) / q AS p0, CAST(cost AS DOUBLE) / q AS c0,
              CAST(net - cost AS DOUBLE) AS pr0 FROM per WHERE year = 2023),
s1 AS (SELECT category, product_id, CAST(q AS DOUBLE) AS q1, CAST(net AS DOUBLE) / q AS p1, CAST(cost AS DOUBLE) / q AS c1,
              CAST(net - cost AS DOUBLE) AS pr1 FROM per WHERE year = 2024),
b AS (SELECT coalesce(s0.category, s1.category) AS category, s0.*, s1.* EXCLUDE (category, product_id)
      FROM s0 FULL JOIN s1 ON s0.category IS NOT DISTINCT FROM s1.category AND s0.product_id = s1.product_id),
a AS (SELECT category,
             sum(q0) FILTER (WHERE q0 IS NOT NULL AND q1 IS NOT NULL) AS Q0,
             sum(q1) FILTER (WHERE q0 IS NOT NULL AND q1 IS NOT NULL) AS Q1,
             sum(q0 * (p0 - c0)) FILTER (WHERE q0 IS NOT NULL AND q1 IS NOT NULL) AS S0,
             sum(q1 * (p0 - c0)) FILTER (WHERE q0 IS NOT NULL AND q1 IS NOT NULL) AS S10,
             sum(q1 * (p1 - p0)) FILTER (WHERE q0 IS NOT NULL AND q1 IS NOT NULL) AS price,
             sum(-q1 * (c1 - c0)) FILTER (WHERE q0 IS NOT NULL AND q1 IS NOT NULL) AS cost,
             sum(pr1) FILTER (WHERE q0 IS NULL) AS new,
             sum(-pr0) FILTER (WHERE q1 IS NULL) AS lost
      FROM b GROUP BY 1)
SELECT coalesce(prof.category, a.category) AS category, coalesce(p0, 0) AS profit_2023, coalesce(p1, 0) AS profit_2024,
       coalesce((Q1 - Q0) * (S0 / nullif(Q0, 0)), 0) AS volume,
       coalesce(S10 - Q1 * (S0 / nullif(Q0, 0)), 0) AS mix,
       coalesce(price, 0) AS price, coalesce(cost, 0) AS cost, coalesce(new, 0) AS new, coalesce(lost, 0) AS lost
FROM prof FULL JOIN a ON a.category IS NOT DISTINCT FROM prof.category
