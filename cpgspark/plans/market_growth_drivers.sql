-- A brand's change in market sales split by distribution, velocity, price and markets entered or left.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1
),
c AS (SELECT *, upper(trim(brand)) AS b FROM lp),
y AS (SELECT category, b AS brand, market, year(period) AS y, sum(value_sales) AS v, sum(volume_units) AS u, sum(weighted_distribution) AS d
      FROM c WHERE value_sales > 0 AND volume_units > 0 AND weighted_distribution > 0 AND year(period) IN (2023, 2024) GROUP BY ALL),
k AS (SELECT DISTINCT category, brand, market FROM y),
j AS (SELECT k.*, CAST(o.v AS DOUBLE) AS v0, o.u AS u0, o.d AS d0, CAST(n.v AS DOUBLE) AS v1, n.u AS u1, n.d AS d1
      FROM k LEFT JOIN y o ON (o.category, o.brand, o.market) = (k.category, k.brand, k.market) AND o.y = 2023
             LEFT JOIN y n ON (n.category, n.brand, n.market) = (k.category, k.brand, k.market) AND n.y = 2024),
l AS (SELECT *, CASE WHEN v0 = v1 THEN v0 ELSE (v1 - v0) / ln(v1 / v0) END AS w FROM j)
SELECT category, brand,
       CAST(coalesce(sum(v0), 0) AS DECIMAL(38,2)) AS value_2023, CAST(coalesce(sum(v1), 0) AS DECIMAL(38,2)) AS value_2024,
       coalesce(sum(w * ln(d1 / d0)), 0) AS distribution,
       coalesce(sum(w * ln((u1 / d1) / (u0 / d0))), 0) AS velocity,
       coalesce(sum(w * ln((v1 / u1) / (v0 / u0))), 0) AS price,
       coalesce(sum(v1) FILTER (WHERE v0 IS NULL), 0) AS entered,
       coalesce(-sum(v0) FILTER (WHERE v1 IS NULL), 0) AS exited
FROM l GROUP BY 1, 2
