-- Normalized intake SKUs unknown to the master.
WITH i AS (SELECT nullif(upper(regexp_replace(translate(raw_sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', '', 'g')), '') AS sku, received_at FROM intake_records),
m AS (SELECT DISTINCT nullif(upper(regexp_replace(translate(sku, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', '', 'g')), '') AS sku FROM product_master)
SELECT sku, count(*) AS n_records, min(received_at) AS first_received
FROM i WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM m WHERE sku IS NOT NULL)
GROUP BY 1
