-- Fatality label of eligible cases from the normalised outcome.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT * FROM cur
  WHERE outcome IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND date_confirmation IS NOT NULL
    AND outcome <> 'https://case-portal.example/daily-cases.php'
)
SELECT e.case_id, coalesce(t.canonical, e.outcome) AS outcome_norm,
       CASE WHEN coalesce(t.canonical, e.outcome) = 'Deceased' THEN 1 ELSE 0 END AS deceased_binary
FROM elig e LEFT JOIN term_map t ON t.kind = 'outcome' AND t.term = e.outcome
