-- Valid dose report lines converted to typed rows, one per report_id.
WITH valid_vaccination_reports AS (
  SELECT DISTINCT ON (report_id)
         report_id, received_at, location,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(trim(date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(date), '%m/%d/%Y') AS DATE) END AS date,
         CASE WHEN new_vaccinations IS NULL THEN NULL WHEN trim(new_vaccinations) = '' THEN 0 WHEN regexp_full_match(trim(new_vaccinations), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_vaccinations), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_vaccinations
  FROM vaccination_feed
  WHERE (new_vaccinations IS NULL OR trim(new_vaccinations) = '' OR (CASE WHEN new_vaccinations IS NULL THEN NULL WHEN trim(new_vaccinations) = '' THEN 0 WHEN regexp_full_match(trim(new_vaccinations), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_vaccinations), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL)
)
SELECT * FROM valid_vaccination_reports
