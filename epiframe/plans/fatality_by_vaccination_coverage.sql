-- Pooled fatality of country days by doses given so far per 100 people, in steps of 10.
WITH panel AS ({harmonized_country_panel}),
days AS (
  SELECT *, SUM(doses) OVER (PARTITION BY location ORDER BY date) AS given FROM panel
),
steps AS (
  SELECT *, CAST(given * 10 AS HUGEINT) AS tens, CAST(population AS HUGEINT) AS people
  FROM days WHERE population <> 0
)
SELECT CAST((tens // people - CASE WHEN tens % people <> 0 AND tens < 0 THEN 1 ELSE 0 END) * 10 AS BIGINT)
         AS coverage_from,
       COUNT(*) AS country_days, CAST(SUM(new_cases) AS BIGINT) AS total_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(CAST(SUM(new_cases) AS DOUBLE), 0) * 100 AS death_pct
FROM steps GROUP BY 1
