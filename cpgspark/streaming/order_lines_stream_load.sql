-- Latest version of every sales line.
SELECT order_no, line_no, order_ts, product_id, qty, line_amount, status, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                               ORDER BY loaded_at DESC, qty DESC, status ASC,
                                        product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
  FROM order_lines) WHERE rn = 1
