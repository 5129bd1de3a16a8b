-- Quarantined report lines of both feeds with the first invalid count column.
WITH bad_outcomes AS (
  SELECT DISTINCT ON (report_id) 'outcome_feed' AS feed, report_id,
         COALESCE(CASE WHEN NOT (population IS NULL OR trim(population) = '' OR (CASE WHEN population IS NULL THEN NULL WHEN trim(population) = '' THEN 0 WHEN regexp_full_match(trim(population), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(population), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN 'population' END, CASE WHEN NOT (total_cases IS NULL OR trim(total_cases) = '' OR (CASE WHEN total_cases IS NULL THEN NULL WHEN trim(total_cases) = '' THEN 0 WHEN regexp_full_match(trim(total_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_cases), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN 'total_cases' END, CASE WHEN NOT (new_cases IS NULL OR trim(new_cases) = '' OR (CASE WHEN new_cases IS NULL THEN NULL WHEN trim(new_cases) = '' THEN 0 WHEN regexp_full_match(trim(new_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_cases), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN 'new_cases' END, CASE WHEN NOT (total_deaths IS NULL OR trim(total_deaths) = '' OR (CASE WHEN total_deaths IS NULL THEN NULL WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN 'total_deaths' END, CASE WHEN NOT (new_deaths IS NULL OR trim(new_deaths) = '' OR (CASE WHEN new_deaths IS NULL THEN NULL WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN 'new_deaths' END) AS "column",
         COALESCE(CASE WHEN NOT (population IS NULL OR trim(population) = '' OR (CASE WHEN population IS NULL THEN NULL WHEN trim(population) = '' THEN 0 WHEN regexp_full_match(trim(population), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(population), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN population END, CASE WHEN NOT (total_cases IS NULL OR trim(total_cases) = '' OR (CASE WHEN total_cases IS NULL THEN NULL WHEN trim(total_cases) = '' THEN 0 WHEN regexp_full_match(trim(total_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_cases), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN total_cases END, CASE WHEN NOT (new_cases IS NULL OR trim(new_cases) = '' OR (CASE WHEN new_cases IS NULL THEN NULL WHEN trim(new_cases) = '' THEN 0 WHEN regexp_full_match(trim(new_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_cases), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN new_cases END, CASE WHEN NOT (total_deaths IS NULL OR trim(total_deaths) = '' OR (CASE WHEN total_deaths IS NULL THEN NULL WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN total_deaths END, CASE WHEN NOT (new_deaths IS NULL OR trim(new_deaths) = '' OR (CASE WHEN new_deaths IS NULL THEN NULL WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN new_deaths END) AS value
  FROM outcome_feed
),
bad_vaccinations AS (
  SELECT DISTINCT ON (report_id) 'vaccination_feed' AS feed, report_id,
         CASE WHEN NOT (new_vaccinations IS NULL OR trim(new_vaccinations) = '' OR (CASE WHEN new_vaccinations IS NULL THEN NULL WHEN trim(new_vaccinations) = '' THEN 0 WHEN regexp_full_match(trim(new_vaccinations), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_vaccinations), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN 'new_vaccinations' END AS "column",
         CASE WHEN NOT (new_vaccinations IS NULL OR trim(new_vaccinations) = '' OR (CASE WHEN new_vaccinations IS NULL THEN NULL WHEN trim(new_vaccinations) = '' THEN 0 WHEN regexp_full_match(trim(new_vaccinations), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_vaccinations), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL) THEN new_vaccinations END AS value
  FROM vaccination_feed
)
SELECT * FROM bad_outcomes WHERE "column" IS NOT NULL
UNION ALL
SELECT * FROM bad_vaccinations WHERE "column" IS NOT NULL
