-- Master attributes per intake record by exact normalized SKU.
WITH m AS (SELECT nullif(upper(regexp_replace(translate(sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', '', 'g')), '') AS sku, count(*) AS n, min(product_id) AS product_id, min(brand) AS brand,
                  min(category) AS category
           FROM product_master GROUP BY 1 HAVING nullif(upper(regexp_replace(translate(sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', '', 'g')), '') IS NOT NULL)
SELECT i.record_id,
       CASE WHEN m.n = 1 THEN 'matched' WHEN m.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status,
       CASE WHEN m.n = 1 THEN m.product_id END AS product_id,
       CASE WHEN m.n = 1 THEN m.brand END AS brand,
       CASE WHEN m.n = 1 THEN m.category END AS category
FROM intake_records i LEFT JOIN m ON m.sku = nullif(upper(regexp_replace(translate(i.raw_sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', '', 'g')), '')
