-- Rows of each dashboard extract.
SELECT 'global_totals' AS extract, CAST(1 AS BIGINT) AS rows
UNION ALL
SELECT 'region_deaths', COUNT(*) FROM (
  SELECT location FROM outcomes
  WHERE rtrim(continent) = ''
    AND lower(rtrim(location)) NOT IN ('world', 'european union', 'international')
  GROUP BY location
)
UNION ALL
SELECT 'peak_infection', COUNT(*) FROM (SELECT DISTINCT location, population FROM outcomes)
UNION ALL
SELECT 'infection_series', COUNT(*) FROM (SELECT DISTINCT location, population, date FROM outcomes)
