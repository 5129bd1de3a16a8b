-- Daily summed deaths per blank-continent aggregate, World, EU and International excluded.
SELECT location, date, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths
FROM outcomes
WHERE rtrim(continent) = ''
  AND lower(rtrim(location)) NOT IN ('world', 'european union', 'international')
GROUP BY location, date
ORDER BY location, date NULLS FIRST
