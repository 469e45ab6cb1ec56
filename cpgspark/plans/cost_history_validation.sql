-- Products whose cost history has issues.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
per AS (SELECT product_id, bool_or(unit_cost IS NULL) AS has_null, bool_or(unit_cost IS NOT NULL) AS has_cost
        FROM unit_costs GROUP BY 1),
conf AS (SELECT DISTINCT product_id FROM (
           SELECT product_id, valid_from FROM unit_costs WHERE unit_cost IS NOT NULL
           GROUP BY 1, 2 HAVING count(DISTINCT unit_cost) > 1)),
sold AS (SELECT DISTINCT product_id FROM clean),
ids AS (SELECT product_id FROM per UNION SELECT product_id FROM sold),
x AS (SELECT i.product_id,
             list_sort(list_filter([
               CASE WHEN s.product_id IS NOT NULL AND NOT coalesce(p.has_cost, false) THEN 'never_costed' END,
               CASE WHEN p.has_null THEN 'null_cost' END,
               CASE WHEN c.product_id IS NOT NULL THEN 'same_day_conflict' END,
               CASE WHEN p.product_id IS NOT NULL AND m.product_id IS NULL THEN 'unknown_product' END], lambda v: v IS NOT NULL)) AS issues
      FROM ids i LEFT JOIN per p USING (product_id) LEFT JOIN conf c USING (product_id)
      LEFT JOIN sold s USING (product_id) LEFT JOIN (SELECT DISTINCT product_id FROM product_master) m USING (product_id))
SELECT product_id, issues FROM x WHERE len(issues) > 0
