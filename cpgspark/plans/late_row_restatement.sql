-- Late-loaded rows per load day and order month.
WITH d AS (SELECT DISTINCT * FROM order_lines
           WHERE CAST(loaded_at AS DATE) > last_day(CAST(order_ts AS DATE)))
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       count(*) AS n_rows, CAST(sum(line_amount) AS DECIMAL(38,2)) AS net
FROM d GROUP BY 1, 2
