-- Keyword label of each master product from its normalized name.
WITH r AS (SELECT * FROM (VALUES (1, 'YOGURT', 'CHILLED'), (2, 'DUMPLING', 'CHILLED'), (3, 'SHAMPOO', 'HAIR'), (4, '酱油', 'SAUCE'), (5, 'FAMILY PACK', 'BULK')) v(priority, keyword, label)),
n AS (SELECT product_id, nullif(upper(trim(regexp_replace(translate(product_name, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', ' ', 'g'))), '') AS name FROM product_master)
SELECT n.product_id, (SELECT r.label FROM r WHERE contains(n.name, r.keyword) ORDER BY r.priority LIMIT 1) AS label
FROM n
