-- Day-first dates of current cases; anything but d.m.yyyy naming a real date is null.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
)
SELECT case_id,
  CASE WHEN regexp_full_match(date_onset_symptoms, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
       THEN try_strptime(date_onset_symptoms, '%d.%m.%Y')::DATE END AS date_onset_symptoms,
  CASE WHEN regexp_full_match(date_admission_hospital, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
       THEN try_strptime(date_admission_hospital, '%d.%m.%Y')::DATE END AS date_admission_hospital,
  CASE WHEN regexp_full_match(date_confirmation, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
       THEN try_strptime(date_confirmation, '%d.%m.%Y')::DATE END AS date_confirmation,
  CASE WHEN regexp_full_match(travel_history_dates, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
       THEN try_strptime(travel_history_dates, '%d.%m.%Y')::DATE END AS travel_history_dates,
  CASE WHEN regexp_full_match(date_death_or_discharge, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
       THEN try_strptime(date_death_or_discharge, '%d.%m.%Y')::DATE END AS date_death_or_discharge
FROM cur
