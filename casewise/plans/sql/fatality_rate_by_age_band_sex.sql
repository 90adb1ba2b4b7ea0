-- Deaths, cases and fatality rate of eligible cases by age band and sex.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT * FROM cur
  WHERE outcome IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND date_confirmation IS NOT NULL
    AND outcome <> 'https://case-portal.example/daily-cases.php'
), coded AS (
  SELECT coalesce(a.canonical, e.age) AS age_band, e.sex,
         CASE WHEN coalesce(o.canonical, e.outcome) = 'Deceased' THEN 1 ELSE 0 END AS dead
  FROM elig e
  LEFT JOIN term_map a ON a.kind = 'age' AND a.term = e.age
  LEFT JOIN term_map o ON o.kind = 'outcome' AND o.term = e.outcome
)
SELECT age_band, sex, count(*) AS n, sum(dead)::BIGINT AS deaths, sum(dead) / count(*) AS fatality_rate
FROM coded GROUP BY age_band, sex
