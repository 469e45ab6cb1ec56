-- Brand price relative to its category per market and year.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1
),
c AS (SELECT *, upper(trim(brand)) AS b FROM lp
      WHERE value_sales IS NOT NULL AND volume_units IS NOT NULL AND volume_units > 0),
per AS (SELECT market, category, CAST(year(period) AS INTEGER) AS year, b AS brand,
               sum(value_sales) AS v, sum(volume_units) AS q FROM c GROUP BY 1, 2, 3, 4)
SELECT market, category, year, brand, CAST(v AS DOUBLE) / q AS price,
       100 * (CAST(v AS DOUBLE) / q) /
       (CAST(sum(v) OVER (PARTITION BY market, category, year) AS DOUBLE) / sum(q) OVER (PARTITION BY market, category, year)) AS index
FROM per
