-- Trailing 7-calendar-day average of daily cases and deaths per location.
WITH daily AS (
  SELECT location, date,
         CAST(SUM(new_cases) AS BIGINT) AS new_cases,
         CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
  FROM outcomes
  WHERE location IS NOT NULL AND date IS NOT NULL
  GROUP BY location, date
)
SELECT location, date, new_cases, new_deaths,
       SUM(CAST(new_cases AS DOUBLE)) OVER w / 7 AS new_cases_avg,
       SUM(CAST(new_deaths AS DOUBLE)) OVER w / 7 AS new_deaths_avg
FROM daily
WINDOW w AS (PARTITION BY location ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
