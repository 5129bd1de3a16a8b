-- Raw location spellings sharing one trimmed, lower-cased form.
WITH o AS (
  SELECT location, COUNT(*) AS n FROM outcomes WHERE location IS NOT NULL GROUP BY location
),
v AS (
  SELECT location, COUNT(*) AS n FROM vaccinations WHERE location IS NOT NULL GROUP BY location
),
spellings AS (
  SELECT COALESCE(o.location, v.location) AS location,
         COALESCE(o.n, 0) AS outcome_rows, COALESCE(v.n, 0) AS vaccination_rows
  FROM o FULL OUTER JOIN v ON o.location = v.location
),
normalized AS (
  SELECT lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS normalized_location, *
  FROM spellings
)
SELECT normalized_location, location, outcome_rows, vaccination_rows
FROM normalized
WHERE normalized_location IN (
  SELECT normalized_location FROM normalized GROUP BY normalized_location HAVING COUNT(*) > 1
)
