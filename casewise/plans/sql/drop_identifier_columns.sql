-- Eligible cases without outcome, identifier, place and timestamp columns.
WITH cur AS (
  SELECT * FROM case_lines
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
), elig AS (
  SELECT * FROM cur
  WHERE outcome IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND date_confirmation IS NOT NULL
    AND outcome <> 'https://case-portal.example/daily-cases.php'
)
SELECT case_id, age, sex, latitude, longitude, date_onset_symptoms, date_admission_hospital,
       date_confirmation, symptoms, travel_history_dates, travel_history_location,
       chronic_disease_binary, chronic_disease, date_death_or_discharge, travel_history_binary
FROM elig
