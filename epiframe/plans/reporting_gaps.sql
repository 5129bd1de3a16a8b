-- First and last day, reported days and missing days per location.
SELECT location, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS reported_days,
       CAST(date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(DISTINCT date) AS BIGINT) AS missing_days
FROM outcomes
WHERE location IS NOT NULL AND date IS NOT NULL
GROUP BY location
