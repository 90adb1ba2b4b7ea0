-- Every delivered row whose outcome is missing or not the junk link.
SELECT case_id, updated_at, outcome
FROM case_lines
WHERE outcome IS NULL OR outcome <> 'https://case-portal.example/daily-cases.php'
