-- Rows and distinct locations per encoding of the continent field.
SELECT CASE
         WHEN continent IS NULL THEN 'null'
         WHEN continent = '' THEN 'empty'
         WHEN regexp_full_match(continent, ' +') THEN 'blank'
         WHEN starts_with(continent, ' ') OR ends_with(continent, ' ') THEN 'padded'
         ELSE 'named'
       END AS encoding,
       COUNT(*) AS rows,
       COUNT(DISTINCT location) AS locations
FROM outcomes
GROUP BY 1
