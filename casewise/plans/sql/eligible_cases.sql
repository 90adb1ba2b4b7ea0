-- Eligible current cases: latest version per case, required fields present, no junk outcome.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
)
SELECT case_id, updated_at, outcome, sex, age, date_confirmation
FROM cur
WHERE outcome IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
  AND date_confirmation IS NOT NULL
  AND outcome <> 'https://case-portal.example/daily-cases.php'
