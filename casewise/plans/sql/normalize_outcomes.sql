-- Outcome spellings of current cases mapped through the outcome lookup.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
)
SELECT c.case_id, c.outcome, coalesce(t.canonical, c.outcome) AS outcome_norm
FROM cur c LEFT JOIN term_map t ON t.kind = 'outcome' AND t.term = c.outcome
