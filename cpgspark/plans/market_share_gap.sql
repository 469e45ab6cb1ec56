-- Sales that own brands would add in each market at their overall share of the category.
WITH lp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1 AND value_sales IS NOT NULL
), per AS (SELECT market, category, CAST(year(period) AS INT) AS year, sum(value_sales) AS value,
                  coalesce(sum(value_sales) FILTER (WHERE own_brand), 0) AS own_value FROM lp GROUP BY ALL),
shares AS (SELECT *, CAST(own_value AS DOUBLE) / nullif(CAST(value AS DOUBLE), 0) AS own_share,
                  CAST(sum(own_value) OVER w AS DOUBLE) / nullif(CAST(sum(value) OVER w AS DOUBLE), 0) AS overall_share
           FROM per WINDOW w AS (PARTITION BY category, year))
SELECT *, round(overall_share * CAST(value AS DOUBLE) - CAST(own_value AS DOUBLE), 2) AS gap FROM shares
