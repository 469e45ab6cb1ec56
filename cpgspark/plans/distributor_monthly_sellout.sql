-- Monthly sell-out per distributor from ok report lines.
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
n AS (SELECT *, upper(trim(store_text)) AS st,
             upper(regexp_replace(translate(sku_text, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '[-\s]', '', 'g')) AS sk
      FROM v WHERE status = 'ok')
SELECT distributor_code, CAST(date_trunc('month', sale_date_v) AS DATE) AS month, count(*) AS lines,
       CAST(sum(pieces) AS BIGINT) AS pieces, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT nullif(st, '')) AS stores, count(DISTINCT nullif(sk, '')) AS skus
FROM n GROUP BY 1, 2
