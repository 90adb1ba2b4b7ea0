-- Whether an eligible case shows symptoms, chronic disease, either of them, or travel.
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
), flags AS (
  SELECT e.case_id,
         d.date_onset_symptoms IS NOT NULL OR e.symptoms IS NOT NULL AS ill,
         coalesce(e.chronic_disease_binary, false) OR e.chronic_disease IS NOT NULL AS chronic,
         d.travel_history_dates IS NOT NULL OR coalesce(e.travel_history_binary, false)
           OR e.travel_history_location IS NOT NULL AS travelled
  FROM elig e JOIN days d USING (case_id)
)
SELECT case_id, ill::INTEGER AS symptoms_binary, chronic::INTEGER AS chronic_disease_binary,
       (ill OR chronic)::INTEGER AS symptom_disease_binary, travelled::INTEGER AS travel_history_binary
FROM flags
