-- What each month's delivery of sales lines added, corrected and changed in net, per order month.
WITH delivered AS (
  SELECT * FROM (
    SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS delivery,
           row_number() OVER (PARTITION BY order_no, line_no, date_trunc('month', loaded_at)
                              ORDER BY loaded_at DESC, qty DESC, status ASC,
                                       product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), versions AS (
  SELECT order_no, line_no, delivery, CAST(date_trunc('month', order_ts) AS DATE) AS month,
         CASE WHEN status <> 'cancelled' THEN coalesce(line_amount, 0) ELSE 0 END AS net
  FROM delivered
), replaced AS (
  SELECT *, lag(month) OVER w AS month_before, lag(net) OVER w AS net_before
  FROM versions WINDOW w AS (PARTITION BY order_no, line_no ORDER BY delivery)
), effects AS (
  SELECT delivery, month, CAST(month_before IS NULL AS INT) AS new, CAST(month_before IS NOT NULL AS INT) AS corrected, net FROM replaced
  UNION ALL
  SELECT delivery, month_before, 0, 0, -net_before FROM replaced WHERE month_before IS NOT NULL)
SELECT delivery, month, CAST(sum(new) AS BIGINT) AS new_lines, CAST(sum(corrected) AS BIGINT) AS corrected_lines,
       CAST(sum(net) AS DECIMAL(38,2)) AS net_change
FROM effects GROUP BY 1, 2
