-- Latest release of every panel cell, brand trimmed.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1
)
SELECT period, market, channel, category, trim(brand) AS brand, release_no, value_sales, volume_units,
       weighted_distribution
FROM lp
