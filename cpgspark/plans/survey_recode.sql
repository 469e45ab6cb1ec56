-- Long answers with codebook label, score and status.
WITH long AS (
  SELECT DISTINCT response_id, question, code FROM (
    SELECT response_id, 'q_overall' AS question, CAST(q_overall AS VARCHAR) AS code FROM survey_responses
    UNION ALL SELECT response_id, 'q_value', CAST(q_value AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_quality', CAST(q_quality AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_service', CAST(q_service AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_recommend', CAST(q_recommend AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_brands_aware', trim(unnest(string_split(q_brands_aware, ';'))) FROM survey_responses
    UNION ALL SELECT response_id, 'q_channels', trim(unnest(string_split(q_channels, ';'))) FROM survey_responses)
  WHERE code IS NOT NULL AND code <> ''),
book AS (SELECT DISTINCT question, code, label, score, is_missing FROM survey_codebook),
rec AS (SELECT l.response_id, l.question, l.code, b.label, CAST(b.score AS INTEGER) AS score,
               CASE WHEN b.question IS NULL THEN 'unknown' WHEN b.is_missing THEN 'missing' ELSE 'valid' END AS status
        FROM long l LEFT JOIN book b ON b.question = l.question AND b.code = l.code)
SELECT * FROM rec
