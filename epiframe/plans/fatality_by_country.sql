-- Summed cases and deaths and pooled fatality per location.
SELECT location, SUM(CAST(new_cases AS DOUBLE)) AS total_cases,
       SUM(CAST(new_deaths AS DOUBLE)) AS total_deaths,
       SUM(CAST(new_deaths AS DOUBLE)) / NULLIF(SUM(CAST(new_cases AS DOUBLE)), 0) * 100 AS death_pct
FROM outcomes
WHERE continent IS NOT NULL
GROUP BY location
ORDER BY death_pct DESC NULLS LAST
