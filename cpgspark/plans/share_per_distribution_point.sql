-- Own-brand value share per point of weighted distribution.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1
),
c AS (SELECT *, upper(trim(brand)) AS b FROM lp),
per AS (SELECT market, category, period, b AS brand, sum(value_sales) AS v,
               avg(weighted_distribution) AS distribution, bool_or(own_brand) AS own
        FROM c GROUP BY 1, 2, 3, 4),
s AS (SELECT *, CAST(v AS DOUBLE) / nullif(CAST(sum(v) OVER (PARTITION BY market, category, period) AS DOUBLE), 0) AS value_share
      FROM per)
SELECT market, category, period, brand, value_share, distribution,
       CASE WHEN distribution <> 0 THEN 100 * value_share / distribution END AS efficiency
FROM s WHERE own
