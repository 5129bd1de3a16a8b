-- Total paired doses and peak doses per 100 people per location.
WITH pairs AS (
  SELECT o.continent, o.location, o.date, o.population, v.new_vaccinations
  FROM outcomes AS o
  JOIN vaccinations AS v ON o.location = v.location AND o.date = v.date
  WHERE o.continent IS NOT NULL
),
running AS (
  SELECT continent, location, date, population, new_vaccinations,
         CAST(SUM(new_vaccinations) OVER (
           PARTITION BY location ORDER BY date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_vaccinations
  FROM pairs
)
SELECT location, CAST(SUM(new_vaccinations) AS BIGINT) AS total_vaccinations,
       MAX(CAST(running_vaccinations AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100) AS peak_vaccination_pct
FROM running
GROUP BY location
ORDER BY peak_vaccination_pct DESC NULLS LAST
