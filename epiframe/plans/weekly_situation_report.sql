-- Sums per country and calendar week, and the change in cases from the week before.
WITH panel AS ({harmonized_country_panel}),
weeks AS (
  SELECT location, continent, CAST(date_trunc('week', date) AS DATE) AS week_start,
         last(population ORDER BY date) AS population, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
         CAST(SUM(new_deaths) AS BIGINT) AS new_deaths, CAST(SUM(doses) AS BIGINT) AS doses
  FROM panel GROUP BY ALL
)
SELECT w.*, w.new_cases / NULLIF(CAST(w.population AS DOUBLE), 0) * 100000 AS cases_per_100k,
       CASE WHEN p.new_cases > 0 THEN (w.new_cases - p.new_cases) / CAST(p.new_cases AS DOUBLE) * 100 END
         AS case_change_pct
FROM weeks AS w LEFT JOIN weeks AS p ON p.location = w.location AND p.week_start = w.week_start - 7
