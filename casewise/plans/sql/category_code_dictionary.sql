-- Codes of categorical values: their place in code-point order among the eligible cases.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT * FROM cur
  WHERE outcome IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND date_confirmation IS NOT NULL
    AND outcome <> 'https://case-portal.example/daily-cases.php'
), vals AS (
  SELECT 'age_band' AS feature, coalesce(t.canonical, e.age) AS value
  FROM elig e LEFT JOIN term_map t ON t.kind = 'age' AND t.term = e.age
  UNION SELECT 'sex', sex FROM elig
  UNION SELECT 'symptoms', symptoms FROM elig
  UNION SELECT 'chronic_disease', chronic_disease FROM elig
  UNION SELECT 'travel_history_location', travel_history_location FROM elig
)
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INTEGER AS code, value
FROM vals WHERE value IS NOT NULL
