-- New cases over the pressure of earlier ones, both summed over a week.
WITH panel AS ({harmonized_country_panel}),
weights AS (SELECT k, k * exp(-k / 2.5) / SUM(k * exp(-k / 2.5)) OVER () AS w FROM range(1, 15) AS r(k)),
cases AS (
  SELECT location, date, CAST(greatest(COALESCE(new_cases, 0), 0) AS DOUBLE) AS cases,
         row_number() OVER (PARTITION BY location ORDER BY date) AS day
  FROM panel
),
pressure AS (
  SELECT location, day + k AS day, SUM(w * cases) AS pressure
  FROM cases CROSS JOIN weights GROUP BY location, day + k
)
SELECT location, date,
       CASE WHEN day > 20 THEN SUM(cases) OVER week / NULLIF(SUM(COALESCE(pressure, 0)) OVER week, 0) END
         AS reproduction_number
FROM cases LEFT JOIN pressure USING (location, day)
WINDOW week AS (PARTITION BY location ORDER BY day ROWS 6 PRECEDING)
