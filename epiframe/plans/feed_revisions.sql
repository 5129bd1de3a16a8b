-- Case report keys delivered more than once, first and last arrival.
WITH valid_outcome_reports AS (
  SELECT DISTINCT ON (report_id)
         report_id, received_at, continent, location,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(trim(date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(date), '%m/%d/%Y') AS DATE) END AS date,
         CASE WHEN population IS NULL THEN NULL WHEN trim(population) = '' THEN 0 WHEN regexp_full_match(trim(population), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(population), '^(-?[0-9]+)', 1) AS BIGINT) END AS population,
         CASE WHEN total_cases IS NULL THEN NULL WHEN trim(total_cases) = '' THEN 0 WHEN regexp_full_match(trim(total_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_cases), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_cases,
         CASE WHEN new_cases IS NULL THEN NULL WHEN trim(new_cases) = '' THEN 0 WHEN regexp_full_match(trim(new_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_cases), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_cases,
         CASE WHEN total_deaths IS NULL THEN NULL WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_deaths,
         CASE WHEN new_deaths IS NULL THEN NULL WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_deaths
  FROM outcome_feed
  WHERE (population IS NULL OR trim(population) = '' OR (CASE WHEN population IS NULL THEN NULL WHEN trim(population) = '' THEN 0 WHEN regexp_full_match(trim(population), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(population), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL)
    AND (total_cases IS NULL OR trim(total_cases) = '' OR (CASE WHEN total_cases IS NULL THEN NULL WHEN trim(total_cases) = '' THEN 0 WHEN regexp_full_match(trim(total_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_cases), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL)
    AND (new_cases IS NULL OR trim(new_cases) = '' OR (CASE WHEN new_cases IS NULL THEN NULL WHEN trim(new_cases) = '' THEN 0 WHEN regexp_full_match(trim(new_cases), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_cases), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL)
    AND (total_deaths IS NULL OR trim(total_deaths) = '' OR (CASE WHEN total_deaths IS NULL THEN NULL WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL)
    AND (new_deaths IS NULL OR trim(new_deaths) = '' OR (CASE WHEN new_deaths IS NULL THEN NULL WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(new_deaths), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NOT NULL)
),
ranked AS (
  SELECT location, date, received_at, new_cases,
         COUNT(*) OVER (PARTITION BY location, date) AS reports,
         row_number() OVER (PARTITION BY location, date ORDER BY received_at, report_id) AS up,
         row_number() OVER (PARTITION BY location, date ORDER BY received_at DESC, report_id DESC) AS down
  FROM valid_outcome_reports
  WHERE location IS NOT NULL AND date IS NOT NULL
)
SELECT location, date, MAX(reports) AS reports,
       MAX(CASE WHEN up = 1 THEN received_at END) AS first_received,
       MAX(CASE WHEN down = 1 THEN received_at END) AS last_received,
       MAX(CASE WHEN up = 1 THEN new_cases END) AS first_new_cases,
       MAX(CASE WHEN down = 1 THEN new_cases END) AS last_new_cases
FROM ranked
WHERE reports > 1
GROUP BY location, date
