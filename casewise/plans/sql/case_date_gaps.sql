-- Days from one parsed date of a current case to another.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), days AS (
  SELECT case_id, try_strptime(nullif(regexp_extract(COLUMNS('^(date_.*|travel_history_dates)$'),
                                                     '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$'), ''),
                               '%d.%m.%Y')::DATE AS "\0"
  FROM cur
)
SELECT case_id,
  (date_admission_hospital - date_onset_symptoms)::INTEGER AS difference_admission_onset,
  (date_confirmation - date_onset_symptoms)::INTEGER AS difference_confirmation_onset,
  (date_onset_symptoms - travel_history_dates)::INTEGER AS difference_onset_travel,
  (date_death_or_discharge - date_onset_symptoms)::INTEGER AS difference_deathordischarge_onset,
  (date_admission_hospital - date_confirmation)::INTEGER AS difference_admission_confirmation,
  (date_admission_hospital - travel_history_dates)::INTEGER AS difference_admission_travel,
  (date_death_or_discharge - date_admission_hospital)::INTEGER AS difference_deathordischarge_admission,
  (date_death_or_discharge - date_confirmation)::INTEGER AS difference_deathordischarge_confirmation,
  (date_confirmation - travel_history_dates)::INTEGER AS difference_confirmation_travel
FROM days
