-- One row per country and calendar day, spellings, repeats and gaps settled.
WITH o AS (
  SELECT lower(trim(location)) AS country, trim(location) AS spelling, trim(continent) AS place, *
  FROM outcomes WHERE date IS NOT NULL AND trim(location) <> ''
),
countries AS (
  SELECT country FROM o GROUP BY country HAVING 2 * COUNT(*) FILTER (WHERE place <> '') > COUNT(*)
),
names AS (
  SELECT country, spelling FROM o GROUP BY country, spelling
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY COUNT(*) DESC, spelling) = 1
),
places AS (
  SELECT country, place FROM o WHERE place <> '' GROUP BY country, place
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY COUNT(*) DESC, place) = 1
),
calendar AS (
  SELECT country, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM o GROUP BY country
),
days AS (
  SELECT country, date, MAX(population) AS population, MAX(total_cases) AS total_cases,
         MAX(new_cases) AS new_cases, MAX(total_deaths) AS total_deaths, MAX(new_deaths) AS new_deaths
  FROM o GROUP BY country, date
),
doses AS (
  SELECT lower(trim(location)) AS country, date, SUM(new_vaccinations) AS doses
  FROM vaccinations GROUP BY 1, 2
)
SELECT spelling AS location, place AS continent, c.date,
       last_value(population IGNORE NULLS) OVER so_far AS population,
       last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases, new_cases,
       last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths, new_deaths,
       CAST(COALESCE(doses, 0) AS BIGINT) AS doses, days.date IS NOT NULL AS reported
FROM calendar AS c
JOIN countries USING (country) JOIN names USING (country) JOIN places USING (country)
LEFT JOIN days ON days.country = c.country AND days.date = c.date
LEFT JOIN doses ON doses.country = c.country AND doses.date = c.date
WINDOW so_far AS (PARTITION BY c.country ORDER BY c.date ROWS UNBOUNDED PRECEDING)
