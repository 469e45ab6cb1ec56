-- Monthly sell-out of each distributor by whose territory the stores are in.
WITH p AS (
  SELECT *,
    coalesce(try_strptime(trim(sale_date), '%Y-%m-%d'), try_strptime(trim(sale_date), '%Y/%m/%d'),
             try_strptime(trim(sale_date), '%Y年%m月%d日'), try_strptime(trim(sale_date), '%d.%m.%Y'))::DATE AS sale_date_v,
    CASE WHEN TRY_CAST(replace(qty_text, ',', '') AS DECIMAL(38,6)) = floor(TRY_CAST(replace(qty_text, ',', '') AS DECIMAL(38,6)))
         THEN TRY_CAST(TRY_CAST(replace(qty_text, ',', '') AS DECIMAL(38,6)) AS BIGINT) END AS qty,
    TRY_CAST(regexp_replace(amount_text, '[¥元,\s]', '', 'g') AS DECIMAL(18,2)) AS amount,
    CASE lower(trim(unit_text)) WHEN 'piece' THEN 1 WHEN 'pcs' THEN 1 WHEN '件' THEN 1
                                WHEN 'case' THEN 12 WHEN '箱' THEN 12 END AS factor,
    CASE WHEN json_valid(attrs) THEN json_type(attrs) = 'OBJECT' ELSE false END AS attrs_ok
  FROM (SELECT DISTINCT * FROM distributor_reports)),
v AS (SELECT *, qty * factor AS pieces,
             CASE WHEN sale_date_v IS NOT NULL AND qty IS NOT NULL AND amount IS NOT NULL AND factor IS NOT NULL
                  THEN 'ok' ELSE 'bad' END AS status FROM p),
s AS (SELECT regexp_replace(upper(store_code), '^\s+|\s+$', '', 'g') AS code, min(distributor_code) AS served_by
      FROM stores GROUP BY 1 HAVING count(*) = 1),
t AS (SELECT v.*, s.served_by,
             CASE WHEN s.code IS NULL THEN 'unknown' WHEN s.served_by IS NULL THEN 'direct'
                  WHEN s.served_by = v.distributor_code THEN 'own' ELSE 'other' END AS territory
      FROM v LEFT JOIN s ON s.code = regexp_replace(upper(v.store_text), '^\s+|\s+$', '', 'g') WHERE v.status = 'ok'),
a AS (SELECT distributor_code, CAST(date_trunc('month', sale_date_v) AS DATE) AS month, territory, served_by,
             count(*) AS lines, CAST(sum(pieces) AS BIGINT) AS pieces, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
      FROM t GROUP BY 1, 2, 3, 4)
SELECT *, CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY distributor_code, month) AS DOUBLE), 0) AS share FROM a
