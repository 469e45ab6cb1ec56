-- Speeder, straight-liner and incomplete flags per response.
WITH med AS (SELECT survey_code, median(duration_s) AS m FROM survey_responses
        WHERE submitted_at IS NOT NULL AND duration_s IS NOT NULL GROUP BY 1),
flags AS (
  SELECT r.response_id,
         coalesce(r.duration_s < 0.5 * med.m, false) AS speeder,
         coalesce(q_overall IS NOT NULL AND q_value IS NOT NULL AND q_quality IS NOT NULL AND q_service IS NOT NULL
                  AND q_overall <> 99 AND q_value <> 99 AND q_quality <> 99 AND q_service <> 99
                  AND q_value = q_overall AND q_quality = q_overall AND q_service = q_overall, false) AS straight_liner,
         (submitted_at IS NULL OR q_overall IS NULL OR q_value IS NULL OR q_quality IS NULL OR q_service IS NULL) AS incomplete
  FROM survey_responses r LEFT JOIN med USING (survey_code))
SELECT * FROM flags
