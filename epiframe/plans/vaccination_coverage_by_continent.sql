-- Running doses over all pairs of a continent, against all its people.
WITH o AS (SELECT rtrim(continent) AS place, * FROM outcomes WHERE rtrim(continent) <> ''),
people AS (
  SELECT place, SUM(largest) AS population
  FROM (SELECT place, rtrim(location) AS name, MAX(population) AS largest
        FROM o WHERE location IS NOT NULL GROUP BY 1, 2)
  GROUP BY place
),
days AS (
  SELECT place, o.date, SUM(new_vaccinations) AS doses
  FROM o JOIN vaccinations AS v ON v.location = o.location AND v.date = o.date
  GROUP BY place, o.date
)
SELECT place AS continent, date, CAST(population AS BIGINT) AS population,
       CAST(SUM(doses) OVER so_far AS BIGINT) AS running_vaccinations,
       CAST(SUM(doses) OVER so_far AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS vaccination_pct
FROM days LEFT JOIN people USING (place)
WINDOW so_far AS (PARTITION BY place ORDER BY date)
