-- Year, month, day and day of week (Monday 0) of every parsed date of current cases.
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
  year(date_onset_symptoms)::INTEGER AS date_onset_symptoms_year, month(date_onset_symptoms)::INTEGER AS date_onset_symptoms_month,
  day(date_onset_symptoms)::INTEGER AS date_onset_symptoms_day, (isodow(date_onset_symptoms) - 1)::INTEGER AS date_onset_symptoms_dayofweek,
  year(date_admission_hospital)::INTEGER AS date_admission_hospital_year, month(date_admission_hospital)::INTEGER AS date_admission_hospital_month,
  day(date_admission_hospital)::INTEGER AS date_admission_hospital_day, (isodow(date_admission_hospital) - 1)::INTEGER AS date_admission_hospital_dayofweek,
  year(date_confirmation)::INTEGER AS date_confirmation_year, month(date_confirmation)::INTEGER AS date_confirmation_month,
  day(date_confirmation)::INTEGER AS date_confirmation_day, (isodow(date_confirmation) - 1)::INTEGER AS date_confirmation_dayofweek,
  year(travel_history_dates)::INTEGER AS travel_history_dates_year, month(travel_history_dates)::INTEGER AS travel_history_dates_month,
  day(travel_history_dates)::INTEGER AS travel_history_dates_day, (isodow(travel_history_dates) - 1)::INTEGER AS travel_history_dates_dayofweek,
  year(date_death_or_discharge)::INTEGER AS date_death_or_discharge_year, month(date_death_or_discharge)::INTEGER AS date_death_or_discharge_month,
  day(date_death_or_discharge)::INTEGER AS date_death_or_discharge_day, (isodow(date_death_or_discharge) - 1)::INTEGER AS date_death_or_discharge_dayofweek
FROM days
