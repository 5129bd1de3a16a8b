-- Days where cumulative cases differ from the previous day's total plus new cases.
WITH single AS (
  SELECT location, date, MAX(total_cases) AS tc, MAX(new_cases) AS nc
  FROM outcomes
  WHERE location IS NOT NULL AND date IS NOT NULL
  GROUP BY location, date
  HAVING COUNT(*) = 1
)
SELECT c.location, c.date, c.tc AS total_cases, p.tc + c.nc AS expected_total_cases
FROM single AS c
JOIN single AS p ON p.location = c.location AND p.date = c.date - 1
WHERE c.tc IS NOT NULL AND c.nc IS NOT NULL AND p.tc IS NOT NULL AND c.tc <> p.tc + c.nc
