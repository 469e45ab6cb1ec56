-- Distributors' product texts with the product that their SKU, or else their name, stands for.
WITH texts AS (
  SELECT distributor_code, nullif(upper(regexp_replace(translate(sku_text, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '[-\s]', '', 'g')), '') AS sku_key,
         nullif(upper(trim(regexp_replace(translate(product_text, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', ' ', 'g'))), '') AS name_key,
         count(*) AS n_lines, CAST(sum(TRY_CAST(regexp_replace(amount_text, '[¥元,\s]', '', 'g') AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS amount
  FROM (SELECT DISTINCT * FROM distributor_reports) GROUP BY 1, 2, 3),
s AS (SELECT nullif(upper(regexp_replace(translate(sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '[-\s]', '', 'g')), '') AS k, count(*) AS n, min(product_id) AS p FROM product_master GROUP BY 1),
p AS (SELECT nullif(upper(trim(regexp_replace(translate(product_name, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', ' ', 'g'))), '') AS k, count(*) AS n, min(product_id) AS p FROM product_master GROUP BY 1)
SELECT distributor_code, sku_key, name_key,
       CASE WHEN s.n = 1 OR p.n = 1 THEN 'matched' WHEN s.n > 1 OR p.n > 1 THEN 'ambiguous' ELSE 'new' END AS match_status,
       CAST(CASE WHEN s.n = 1 THEN 1 WHEN p.n = 1 THEN 2 END AS INTEGER) AS match_tier,
       CASE WHEN s.n = 1 THEN s.p WHEN p.n = 1 THEN p.p END AS product_id, n_lines, amount
FROM texts LEFT JOIN s ON s.k = sku_key LEFT JOIN p ON p.k = name_key
