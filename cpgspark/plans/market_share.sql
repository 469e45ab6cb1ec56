-- Brand value and volume shares per category and year from the latest panel.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1
),
c AS (SELECT *, upper(trim(brand)) AS b FROM lp),
per AS (SELECT category, CAST(year(period) AS INTEGER) AS year, b AS brand,
               CAST(sum(value_sales) AS DECIMAL(38,2)) AS value, sum(volume_units) AS volume
        FROM c GROUP BY 1, 2, 3),
s AS (SELECT category, year, brand, value,
             CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY category, year) AS DOUBLE), 0) AS value_share,
             CAST(volume AS DOUBLE) / nullif(CAST(sum(volume) OVER (PARTITION BY category, year) AS DOUBLE), 0) AS volume_share,
             CAST(row_number() OVER (PARTITION BY category, year ORDER BY value DESC NULLS LAST, brand) AS INTEGER) AS value_rank
      FROM per)
SELECT s.*, s.value_share - p.value_share AS share_change
FROM s LEFT JOIN s p ON p.category = s.category AND p.brand = s.brand AND p.year = s.year - 1
