-- Least-squares slope of log volume on log price per brand and category over latest panel cells.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1),
c AS (SELECT upper(trim(brand)) AS brand, category, ln(CAST(value_sales AS DOUBLE) / volume_units) AS x,
             ln(CAST(volume_units AS DOUBLE)) AS y
      FROM lp WHERE value_sales IS NOT NULL AND value_sales > 0 AND volume_units > 0)
SELECT brand, category, count(*) AS n_cells,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS elasticity,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM c GROUP BY 1, 2
