-- Peak infection per location and population for names matching '%states%'.
SELECT location, population,
       MAX(total_cases) AS peak_cases,
       MAX(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) * 100 AS peak_infection_pct
FROM outcomes
WHERE lower(location) LIKE '%states%'
GROUP BY location, population
ORDER BY peak_infection_pct DESC NULLS LAST
