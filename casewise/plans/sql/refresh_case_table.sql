-- Latest version of every case.
SELECT case_id, updated_at, ingested_at, age, sex, country, latitude, longitude,
       date_onset_symptoms, date_admission_hospital, date_confirmation, symptoms,
       travel_history_dates, travel_history_location, chronic_disease_binary, chronic_disease,
       outcome, date_death_or_discharge, travel_history_binary
FROM case_lines
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) = 1
