-- Country totals and pooled fatality per day.
SELECT date, SUM(CAST(new_cases AS DOUBLE)) AS total_cases,
       SUM(CAST(new_deaths AS DOUBLE)) AS total_deaths,
       SUM(CAST(new_deaths AS DOUBLE)) / NULLIF(SUM(CAST(new_cases AS DOUBLE)), 0) * 100 AS death_pct
FROM outcomes
WHERE rtrim(continent) <> ''
GROUP BY date
ORDER BY date NULLS FIRST
