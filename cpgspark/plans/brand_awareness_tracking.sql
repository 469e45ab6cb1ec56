-- Weighted awareness of each brand per month, with margin of error and significant changes.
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
passed AS (SELECT k.* FROM kept k JOIN flags f USING (response_id) WHERE NOT f.speeder AND NOT f.incomplete),
long AS (
  SELECT DISTINCT response_id, question, code FROM (
    SELECT response_id, 'q_overall' AS question, CAST(q_overall AS VARCHAR) AS code FROM passed
    UNION ALL SELECT response_id, 'q_value', CAST(q_value AS VARCHAR) FROM passed
    UNION ALL SELECT response_id, 'q_quality', CAST(q_quality AS VARCHAR) FROM passed
    UNION ALL SELECT response_id, 'q_service', CAST(q_service AS VARCHAR) FROM passed
    UNION ALL SELECT response_id, 'q_recommend', CAST(q_recommend AS VARCHAR) FROM passed
    UNION ALL SELECT response_id, 'q_brands_aware', trim(unnest(string_split(q_brands_aware, ';'))) FROM passed
    UNION ALL SELECT response_id, 'q_channels', trim(unnest(string_split(q_channels, ';'))) FROM passed)
  WHERE code IS NOT NULL AND code <> ''),
book AS (SELECT DISTINCT question, code, label, score, is_missing FROM survey_codebook),
rec AS (SELECT l.response_id, l.question, l.code, b.label, CAST(b.score AS INTEGER) AS score,
               CASE WHEN b.question IS NULL THEN 'unknown' WHEN b.is_missing THEN 'missing' ELSE 'valid' END AS status
        FROM long l LEFT JOIN book b ON b.question = l.question AND b.code = l.code),
cells AS (SELECT response_id,
                CASE WHEN a IS NULL THEN 'unknown' WHEN a >= 60 THEN '60+' WHEN a >= 45 THEN '45-59'
                     WHEN a >= 30 THEN '30-44' WHEN a >= 18 THEN '18-29' ELSE 'unknown' END AS cell
         FROM (SELECT response_id, TRY_CAST(nullif(regexp_extract(age_text, '(\d+)', 1), '') AS INTEGER) AS a FROM kept)),
tg AS (SELECT * FROM (VALUES ('18-29', 0.25), ('30-44', 0.30), ('45-59', 0.25), ('60+', 0.20)) v(cell, t)),
cc AS (SELECT cell, count(*) AS n FROM cells GROUP BY 1),
wt AS (SELECT tg.cell, (tg.t / sum(tg.t) OVER ()) / (cc.n / sum(cc.n) OVER ()) AS weight FROM tg JOIN cc USING (cell)),
weights AS (SELECT c.response_id, c.cell, CAST(wt.weight AS DOUBLE) AS weight FROM cells c LEFT JOIN wt USING (cell)),
ans AS (SELECT rec.*, weights.weight FROM rec LEFT JOIN weights USING (response_id)),
aware AS (
  SELECT DISTINCT ans.response_id, ans.code, ans.weight AS w, CAST(date_trunc('month', kept.started_at) AS DATE) AS month
  FROM ans JOIN kept USING (response_id)
  WHERE ans.question = 'q_brands_aware' AND ans.status = 'valid' AND ans.weight IS NOT NULL),
base AS (
  SELECT month, count(*) AS respondents, sum(w) AS sw, sum(w) * sum(w) / sum(w * w) AS e
  FROM (SELECT DISTINCT month, response_id, w FROM aware) GROUP BY 1),
p AS (
  SELECT b.month, c.code, b.respondents, coalesce(sum(a.w), 0) / b.sw AS p, b.e
  FROM base b CROSS JOIN (SELECT DISTINCT code FROM survey_codebook WHERE question = 'q_brands_aware' AND NOT is_missing) c
  LEFT JOIN aware a ON a.month = b.month AND a.code = c.code GROUP BY b.month, c.code, b.respondents, b.sw, b.e)
SELECT p.month, p.code, p.respondents, round(p.p, 6) AS awareness, round(1.96 * sqrt(greatest(p.p * (1 - p.p), 0) / p.e), 6) AS margin,
       round(p.p - l.p, 6) AS change,
       abs(p.p - l.p) > 1.96 * sqrt(greatest(p.p * (1 - p.p), 0) / p.e + greatest(l.p * (1 - l.p), 0) / l.e) AS significant
FROM p LEFT JOIN p l ON l.code = p.code AND l.month = p.month - INTERVAL 1 MONTH
