-- Highest deaths and deaths per 100 people per location and population.
SELECT location, population,
       MAX(total_deaths) AS peak_deaths,
       MAX(CAST(total_deaths AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100) AS peak_death_pct
FROM outcomes
WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY peak_death_pct DESC NULLS LAST
