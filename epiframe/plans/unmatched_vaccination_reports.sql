-- Dose rows without a matching country-scope outcomes row, per location.
SELECT v.location, COUNT(*) AS unmatched_rows,
       CAST(SUM(v.new_vaccinations) AS BIGINT) AS unmatched_doses
FROM vaccinations AS v
WHERE NOT EXISTS (
  SELECT 1 FROM outcomes AS o
  WHERE o.continent IS NOT NULL AND o.location = v.location AND o.date = v.date
)
GROUP BY v.location
