-- Cases, deaths and fatality rate by country and month of confirmation.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT * FROM cur
  WHERE outcome IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND date_confirmation IS NOT NULL
    AND outcome <> 'https://case-portal.example/daily-cases.php'
), days AS (
  SELECT case_id, try_strptime(nullif(regexp_extract(COLUMNS('^(date_.*|travel_history_dates)$'),
                                                     '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$'), ''),
                               '%d.%m.%Y')::DATE AS "\0"
  FROM elig
)
SELECT e.country, date_trunc('month', d.date_confirmation)::DATE AS month, count(*) AS n,
       count(*) FILTER (coalesce(t.canonical, e.outcome) = 'Deceased') AS deaths,
       count(*) FILTER (coalesce(t.canonical, e.outcome) = 'Deceased') / count(*) AS fatality_rate
FROM elig e JOIN days d USING (case_id)
LEFT JOIN term_map t ON t.kind = 'outcome' AND t.term = e.outcome
GROUP BY ALL
