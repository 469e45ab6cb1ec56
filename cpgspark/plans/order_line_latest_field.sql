-- Each sales line merged from its versions: latest non-null value per field.
WITH b AS (
  SELECT order_no, line_no, loaded_at, qty, min(status) AS status,
         arg_min(member_id, (status, member_id)) FILTER (WHERE member_id IS NOT NULL) AS member_id,
         arg_min(unit_price, (status, unit_price)) FILTER (WHERE unit_price IS NOT NULL) AS unit_price,
         arg_min(line_amount, (status, line_amount)) FILTER (WHERE line_amount IS NOT NULL) AS line_amount,
         arg_min(currency, (status, currency)) FILTER (WHERE currency IS NOT NULL) AS currency
  FROM order_lines GROUP BY order_no, line_no, loaded_at, qty)
SELECT order_no, line_no,
       arg_max(member_id, (loaded_at, qty)) FILTER (WHERE member_id IS NOT NULL) AS member_id,
       arg_max(unit_price, (loaded_at, qty)) FILTER (WHERE unit_price IS NOT NULL) AS unit_price,
       arg_max(line_amount, (loaded_at, qty)) FILTER (WHERE line_amount IS NOT NULL) AS line_amount,
       arg_max(currency, (loaded_at, qty)) FILTER (WHERE currency IS NOT NULL) AS currency,
       arg_max(status, (loaded_at, qty)) AS status,
       arg_max(qty, (loaded_at, qty)) AS qty
FROM b GROUP BY 1, 2
