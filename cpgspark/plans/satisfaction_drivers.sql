-- Slopes of quality, value and service scores on the overall score, by least squares (Cramer's rule on exact sums).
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
scores AS (
  SELECT response_id, max(score) FILTER (question = 'q_overall') AS o, max(score) FILTER (question = 'q_quality') AS q,
         max(score) FILTER (question = 'q_value') AS v, max(score) FILTER (question = 'q_service') AS s
  FROM rec WHERE status = 'valid' AND score IS NOT NULL GROUP BY 1),
used AS (SELECT * FROM scores WHERE o IS NOT NULL AND q IS NOT NULL AND v IS NOT NULL AND s IS NOT NULL),
m AS (  -- n times the sums of products about the means
  SELECT count(*) AS n,
         count(*) * sum(q * q) - sum(q) * sum(q) AS qq, count(*) * sum(v * v) - sum(v) * sum(v) AS vv,
         count(*) * sum(s * s) - sum(s) * sum(s) AS ss, count(*) * sum(o * o) - sum(o) * sum(o) AS oo,
         count(*) * sum(q * v) - sum(q) * sum(v) AS qv, count(*) * sum(q * s) - sum(q) * sum(s) AS qs,
         count(*) * sum(v * s) - sum(v) * sum(s) AS vs, count(*) * sum(q * o) - sum(q) * sum(o) AS qo,
         count(*) * sum(v * o) - sum(v) * sum(o) AS vo, count(*) * sum(s * o) - sum(s) * sum(o) AS so
  FROM used),
d AS (
  SELECT *, qq * (vv * ss - vs * vs) - qv * (qv * ss - vs * qs) + qs * (qv * vs - vv * qs) AS det,
         qo * (vv * ss - vs * vs) - qv * (vo * ss - vs * so) + qs * (vo * vs - vv * so) AS dq,
         qq * (vo * ss - vs * so) - qo * (qv * ss - vs * qs) + qs * (qv * so - vo * qs) AS dv,
         qq * (vv * so - vo * vs) - qv * (qv * so - vo * qs) + qo * (qv * vs - vv * qs) AS ds
  FROM m),
b AS (SELECT *, CASE WHEN det <> 0 AND oo <> 0 THEN dq / det END AS bq, CASE WHEN det <> 0 AND oo <> 0 THEN dv / det END AS bv,
             CASE WHEN det <> 0 AND oo <> 0 THEN ds / det END AS bs FROM d)
SELECT x.question, CAST(x.b AS DOUBLE) AS coefficient, CAST(x.b * sqrt(x.xx / nullif(oo, 0)) AS DOUBLE) AS importance,
       n AS respondents, CAST((bq * qo + bv * vo + bs * so) / nullif(oo, 0) AS DOUBLE) AS r_squared
FROM b, LATERAL (VALUES ('q_quality', bq, qq), ('q_value', bv, vv), ('q_service', bs, ss)) x(question, b, xx)
