-- Locations with more than one population value.
SELECT location, COUNT(DISTINCT population) AS populations,
       MIN(population) AS min_population, MAX(population) AS max_population
FROM outcomes
WHERE location IS NOT NULL AND population IS NOT NULL
GROUP BY location
HAVING COUNT(DISTINCT population) > 1
