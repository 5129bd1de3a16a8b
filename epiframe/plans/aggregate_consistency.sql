-- Aggregate rows' new cases against the sum over their member countries.
WITH dated AS (
  SELECT * FROM outcomes WHERE date IS NOT NULL
),
countries AS (
  SELECT rtrim(continent) AS region, date, new_cases FROM dated WHERE rtrim(continent) <> ''
),
regions AS (
  SELECT DISTINCT region FROM countries
  UNION
  SELECT 'World'
),
summed AS (
  SELECT region, date, SUM(new_cases) AS s FROM countries WHERE region <> 'World' GROUP BY region, date
  UNION ALL
  SELECT 'World' AS region, date, SUM(new_cases) AS s FROM countries GROUP BY date
),
reported AS (
  SELECT d.location AS region, d.date, SUM(d.new_cases) AS r
  FROM dated AS d JOIN regions AS g ON d.location = g.region
  WHERE d.continent IS NULL OR rtrim(d.continent) = ''
  GROUP BY d.location, d.date
)
SELECT COALESCE(r.region, s.region) AS region, COALESCE(r.date, s.date) AS date,
       CAST(r.r AS BIGINT) AS reported_new_cases, CAST(s.s AS BIGINT) AS summed_new_cases,
       CAST(r.r - s.s AS BIGINT) AS difference
FROM reported AS r
FULL OUTER JOIN summed AS s ON r.region = s.region AND r.date = s.date
