-- Standardized product names.
WITH n AS (SELECT product_id,
                  upper(trim(regexp_replace(translate(product_name, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '\s+', ' ', 'g'))) AS s
           FROM product_master)
SELECT product_id, CASE WHEN s IN ('', 'N/A', 'NULL') THEN NULL ELSE s END AS std_name FROM n
