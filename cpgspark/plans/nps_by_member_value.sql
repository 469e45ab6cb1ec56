-- Net promoter score of surveyed members by RFM monetary score.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY survey_code, member_id ORDER BY started_at DESC, response_id DESC) AS rn
    FROM survey_responses WHERE member_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM survey_responses WHERE member_id IS NULL),
med AS (SELECT survey_code, median(duration_s) AS m FROM kept
        WHERE submitted_at IS NOT NULL AND duration_s IS NOT NULL GROUP BY 1),
flags AS (
  SELECT r.response_id,
         coalesce(r.duration_s < 0.5 * med.m, false) AS speeder,
         coalesce(q_overall IS NOT NULL AND q_value IS NOT NULL AND q_quality IS NOT NULL AND q_service IS NOT NULL
                  AND q_overall <> 99 AND q_value <> 99 AND q_quality <> 99 AND q_service <> 99
                  AND q_value = q_overall AND q_quality = q_overall AND q_service = q_overall, false) AS straight_liner,
         (submitted_at IS NULL OR q_overall IS NULL OR q_value IS NULL OR q_quality IS NULL OR q_service IS NULL) AS incomplete
  FROM kept r LEFT JOIN med USING (survey_code)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), mp AS (SELECT * FROM latest WHERE status = 'paid' AND member_id IS NOT NULL),
per AS (SELECT member_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS monetary FROM mp GROUP BY 1),
rfm AS (SELECT member_id, CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / (SELECT count(*) FROM per)) AS INTEGER) AS m_score FROM per)
SELECT rfm.m_score, count(*) AS respondents, count(*) FILTER (WHERE k.q_recommend >= 9) AS promoters,
       count(*) FILTER (WHERE k.q_recommend <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE k.q_recommend >= 9) - count(*) FILTER (WHERE k.q_recommend <= 6)) / count(*) AS nps
FROM kept k JOIN flags f USING (response_id) LEFT JOIN rfm USING (member_id)
WHERE NOT f.speeder AND NOT f.incomplete AND k.member_id IS NOT NULL AND k.q_recommend IS NOT NULL
GROUP BY 1
