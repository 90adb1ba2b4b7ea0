-- Share of correct predictions per run, model and split.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT e.case_id,
         CASE WHEN coalesce(o.canonical, e.outcome) = 'Deceased' THEN 1 ELSE 0 END AS label
  FROM cur e LEFT JOIN term_map o ON o.kind = 'outcome' AND o.term = e.outcome
  WHERE e.outcome IS NOT NULL AND e.sex IS NOT NULL AND e.age IS NOT NULL
    AND e.date_confirmation IS NOT NULL
    AND e.outcome <> 'https://case-portal.example/daily-cases.php'
), s AS (
  SELECT * FROM triage_scores WHERE prob IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, model, case_id
                             ORDER BY scored_at DESC, score_id ASC) = 1
), ls AS (
  SELECT s.score_id, s.run_id, s.model, s.split, s.case_id, e.label,
         s.predicted::INTEGER AS prediction, s.prob
  FROM s JOIN elig e ON e.case_id = s.case_id
)
SELECT run_id, model, split, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ls GROUP BY run_id, model, split
