-- Own-brand panel value against store sales and distributor sell-out per brand and month.
WITH lp AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY period, market, channel, category, upper(trim(brand))
                                 ORDER BY release_no DESC, released_at DESC, panel_row_id DESC) AS r
    FROM market_panel) WHERE r = 1),
own AS (SELECT upper(trim(brand)) AS brand, period AS month, value_sales FROM lp WHERE own_brand),
ob AS (SELECT DISTINCT brand FROM own),
p AS (SELECT brand, month, CAST(sum(value_sales) AS DECIMAL(38,2)) AS panel_value FROM own GROUP BY 1, 2),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1),
master AS (SELECT product_id, upper(trim(brand)) AS brand, upper(regexp_replace(translate(sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '[-\s]', '', 'g')) AS k FROM product_master),
s AS (SELECT m.brand, CAST(date_trunc('month', l.order_ts) AS DATE) AS month, CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS store_net
      FROM latest l JOIN master m USING (product_id) WHERE l.status = 'paid' AND m.brand IN (SELECT brand FROM ob) GROUP BY 1, 2),
single AS (SELECT k, min(brand) AS brand FROM master GROUP BY 1 HAVING count(*) = 1),
rep AS (
  SELECT DISTINCT ON (report_line_id) * FROM distributor_reports ORDER BY report_line_id),
pr AS (
  SELECT *,
    coalesce(try_strptime(trim(sale_date), '%Y-%m-%d'), try_strptime(trim(sale_date), '%Y/%m/%d'),
             try_strptime(trim(sale_date), '%Y年%m月%d日'), try_strptime(trim(sale_date), '%d.%m.%Y'))::DATE AS sale_date_v,
    CASE WHEN TRY_CAST(replace(qty_text, ',', '') AS DECIMAL(38,6)) = floor(TRY_CAST(replace(qty_text, ',', '') AS DECIMAL(38,6)))
         THEN TRY_CAST(TRY_CAST(replace(qty_text, ',', '') AS DECIMAL(38,6)) AS BIGINT) END AS qty,
    TRY_CAST(regexp_replace(amount_text, '[¥元,\s]', '', 'g') AS DECIMAL(18,2)) AS amount,
    CASE lower(trim(unit_text)) WHEN 'piece' THEN 1 WHEN 'pcs' THEN 1 WHEN '件' THEN 1
                                WHEN 'case' THEN 12 WHEN '箱' THEN 12 END AS factor
  FROM rep),
d AS (SELECT single.brand, CAST(date_trunc('month', sale_date_v) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS distributor_amount
      FROM pr JOIN single ON single.k = upper(regexp_replace(translate(pr.sku_text, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '[-\s]', '', 'g'))
      WHERE sale_date_v IS NOT NULL AND qty IS NOT NULL AND amount IS NOT NULL AND factor IS NOT NULL
        AND single.brand IN (SELECT brand FROM ob)
      GROUP BY 1, 2),
j AS (SELECT coalesce(p.brand, s.brand) AS brand, coalesce(p.month, s.month) AS month, p.panel_value, s.store_net
      FROM p FULL JOIN s ON s.brand = p.brand AND s.month = p.month),
k AS (SELECT coalesce(j.brand, d.brand) AS brand, coalesce(j.month, d.month) AS month, j.panel_value, j.store_net, d.distributor_amount
      FROM j FULL JOIN d ON d.brand = j.brand AND d.month = j.month)
SELECT brand, month, panel_value, store_net, distributor_amount,
       CASE WHEN panel_value > 0 THEN CAST(store_net AS DOUBLE) / CAST(panel_value AS DOUBLE) END AS store_to_panel,
       CASE WHEN panel_value > 0 THEN CAST(distributor_amount AS DOUBLE) / CAST(panel_value AS DOUBLE) END AS distributor_to_panel
FROM k
