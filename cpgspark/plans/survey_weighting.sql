-- Age post-stratification weights.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY survey_code, member_id ORDER BY started_at DESC, response_id DESC) AS rn
    FROM survey_responses WHERE member_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM survey_responses WHERE member_id IS NULL),
cells AS (SELECT response_id,
                CASE WHEN a IS NULL THEN 'unknown' WHEN a >= 60 THEN '60+' WHEN a >= 45 THEN '45-59'
                     WHEN a >= 30 THEN '30-44' WHEN a >= 18 THEN '18-29' ELSE 'unknown' END AS cell
         FROM (SELECT response_id, TRY_CAST(nullif(regexp_extract(age_text, '(\d+)', 1), '') AS INTEGER) AS a FROM kept)),
tg AS (SELECT * FROM (VALUES ('18-29', 0.25), ('30-44', 0.30), ('45-59', 0.25), ('60+', 0.20)) v(cell, t)),
cc AS (SELECT cell, count(*) AS n FROM cells GROUP BY 1),
wt AS (SELECT tg.cell, (tg.t / sum(tg.t) OVER ()) / (cc.n / sum(cc.n) OVER ()) AS weight FROM tg JOIN cc USING (cell)),
weights AS (SELECT c.response_id, c.cell, CAST(wt.weight AS DOUBLE) AS weight FROM cells c LEFT JOIN wt USING (cell))
SELECT * FROM weights
