-- Keys occurring in several rows, with the number of distinct whole rows.
WITH per_row AS (
  SELECT continent, location, date, population, total_cases, new_cases, total_deaths,
         new_deaths, COUNT(*) AS n
  FROM outcomes
  WHERE location IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
)
SELECT location, date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows
FROM per_row
GROUP BY location, date
HAVING SUM(n) > 1
