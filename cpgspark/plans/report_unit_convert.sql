-- Reported quantities in pieces, flagging unknown units.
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
  FROM distributor_reports)
SELECT report_line_id, CASE WHEN factor IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS unit_status,
       qty * factor AS pieces
FROM p
