-- 80/20 split within each class by the portable hash h(case_id || ':0'), quotas by largest remainder.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT e.case_id,
         CASE WHEN coalesce(o.canonical, e.outcome) = 'Deceased' THEN 1 ELSE 0 END AS deceased_binary
  FROM cur e LEFT JOIN term_map o ON o.kind = 'outcome' AND o.term = e.outcome
  WHERE e.outcome IS NOT NULL AND e.sex IS NOT NULL AND e.age IS NOT NULL
    AND e.date_confirmation IS NOT NULL
    AND e.outcome <> 'https://case-portal.example/daily-cases.php'
), sizes AS (
  SELECT deceased_binary, count(*) AS n_c FROM elig GROUP BY deceased_binary
), shares AS (
  SELECT deceased_binary, n_c, floor(n_c / 5) AS base, (n_c % 5) AS rem,
         ceil((SELECT sum(n_c) FROM sizes) / 5.0) - (SELECT sum(floor(n_c / 5)) FROM sizes) AS extra
  FROM sizes
), quotas AS (
  SELECT deceased_binary,
         base + CASE WHEN row_number() OVER (ORDER BY rem DESC, deceased_binary) <= extra
                     THEN 1 ELSE 0 END AS t_c
  FROM shares
), ranked AS (
  SELECT e.case_id, e.deceased_binary,
         row_number() OVER (PARTITION BY e.deceased_binary
                            ORDER BY ('0x' || substr(md5(e.case_id || ':0'), 1, 8))::UBIGINT,
                                     e.case_id) AS pos
  FROM elig e
)
SELECT r.case_id, r.deceased_binary, CASE WHEN r.pos <= q.t_c THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quotas q USING (deceased_binary)
