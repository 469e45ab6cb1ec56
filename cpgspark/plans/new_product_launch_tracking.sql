-- Products launched in 2023 and 2024: first paid sale, days to it, and net and stores in the first 84 days.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), paid AS (SELECT product_id, store_id, line_amount, CAST(order_ts AS DATE) AS d FROM latest WHERE status = 'paid'),
launched AS (SELECT product_id, launch_date FROM product_master
             WHERE launch_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
SELECT l.product_id, l.launch_date,
       min(p.d) AS first_sale,
       CAST(datediff('day', l.launch_date, min(p.d)) AS INTEGER) AS days_to_first_sale,
       CAST(sum(CASE WHEN p.d <= l.launch_date + INTERVAL 83 DAY THEN p.line_amount END) AS DECIMAL(38,2)) AS net_12w,
       CAST(count(DISTINCT CASE WHEN p.d <= l.launch_date + INTERVAL 83 DAY THEN p.store_id END) AS BIGINT) AS stores
FROM launched l LEFT JOIN paid p ON p.product_id = l.product_id AND p.d >= l.launch_date
GROUP BY l.product_id, l.launch_date
