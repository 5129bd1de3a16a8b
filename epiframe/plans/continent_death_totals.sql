-- Sum over each continent's locations of the location's highest cumulative deaths.
WITH per_location AS (
  SELECT rtrim(continent) AS continent, location, MAX(total_deaths) AS peak
  FROM outcomes
  WHERE rtrim(continent) <> ''
  GROUP BY rtrim(continent), location
)
SELECT continent, COUNT(location) AS locations, CAST(SUM(peak) AS BIGINT) AS total_deaths
FROM per_location
GROUP BY continent
ORDER BY total_deaths DESC NULLS LAST
