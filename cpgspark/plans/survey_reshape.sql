-- Long answers: one row per response, question and selected code.
WITH long AS (
  SELECT DISTINCT response_id, question, code FROM (
    SELECT response_id, 'q_overall' AS question, CAST(q_overall AS VARCHAR) AS code FROM survey_responses
    UNION ALL SELECT response_id, 'q_value', CAST(q_value AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_quality', CAST(q_quality AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_service', CAST(q_service AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_recommend', CAST(q_recommend AS VARCHAR) FROM survey_responses
    UNION ALL SELECT response_id, 'q_brands_aware', trim(unnest(string_split(q_brands_aware, ';'))) FROM survey_responses
    UNION ALL SELECT response_id, 'q_channels', trim(unnest(string_split(q_channels, ';'))) FROM survey_responses)
  WHERE code IS NOT NULL AND code <> '')
SELECT * FROM long
