-- Rows with a negative daily case or death count.
SELECT location, date, new_cases, new_deaths
FROM outcomes
WHERE new_cases < 0 OR new_deaths < 0
