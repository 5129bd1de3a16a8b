-- Per country, the delay at which new deaths correlate best with new cases.
WITH panel AS ({harmonized_country_panel}),
delays AS (
  SELECT c.location, k AS delay_days, corr(CAST(c.new_cases AS DOUBLE), CAST(d.new_deaths AS DOUBLE)) AS correlation,
         SUM(d.new_deaths) AS deaths, SUM(c.new_cases) AS cases
  FROM panel AS c
  CROSS JOIN range(43) AS delays(k)
  JOIN panel AS d ON d.location = c.location AND d.date = c.date + CAST(k AS INTEGER)
  WHERE c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
  GROUP BY c.location, k
  HAVING COUNT(*) >= 30 AND MIN(c.new_cases) < MAX(c.new_cases) AND MIN(d.new_deaths) < MAX(d.new_deaths)
)
SELECT location, delay_days, correlation,
       CAST(deaths AS DOUBLE) / NULLIF(CAST(cases AS DOUBLE), 0) * 100 AS death_pct
FROM delays
QUALIFY row_number() OVER (PARTITION BY location ORDER BY correlation DESC, delay_days) = 1
