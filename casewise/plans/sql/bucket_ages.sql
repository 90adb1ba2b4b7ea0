-- Age text of current cases mapped through the age lookup.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
)
SELECT c.case_id, c.age, coalesce(t.canonical, c.age) AS age_band
FROM cur c LEFT JOIN term_map t ON t.kind = 'age' AND t.term = c.age
