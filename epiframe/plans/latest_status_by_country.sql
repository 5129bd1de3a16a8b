-- Latest day per location with that day's largest population and counts.
WITH kept AS (
  SELECT * FROM outcomes WHERE continent IS NOT NULL AND date IS NOT NULL
),
last AS (
  SELECT location, MAX(date) AS last_date FROM kept GROUP BY location
)
SELECT l.location, l.last_date,
       MAX(k.population) AS population,
       MAX(k.total_cases) AS total_cases,
       MAX(k.total_deaths) AS total_deaths
FROM last AS l
JOIN kept AS k ON k.location IS NOT DISTINCT FROM l.location AND k.date = l.last_date
GROUP BY l.location, l.last_date
