-- Brand count, top-four share and Herfindahl index per category and year.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1
),
c AS (SELECT *, upper(trim(brand)) AS b FROM lp),
per AS (SELECT category, CAST(year(period) AS INTEGER) AS year, b AS brand, sum(value_sales) AS value
        FROM c GROUP BY 1, 2, 3),
s AS (SELECT category, year,
             CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY category, year) AS DOUBLE), 0) AS share,
             row_number() OVER (PARTITION BY category, year ORDER BY value DESC NULLS LAST, brand) AS rk
      FROM per)
SELECT category, year, count(*) AS n_brands, sum(share) FILTER (WHERE rk <= 4) AS top4_share,
       10000 * sum(share * share) AS hhi
FROM s GROUP BY 1, 2
