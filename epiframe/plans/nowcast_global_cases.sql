-- Cases of the last 42 days known on 2023-03-26, scaled up by how much was known equally late before.
WITH reports AS ({ingest_outcome_feed}),
r AS (
  SELECT location, date, CAST(received_at AS DATE) AS arrived, received_at, report_id, COALESCE(new_cases, 0) AS cases
  FROM reports WHERE location IS NOT NULL AND date IS NOT NULL
),
moments AS (
  SELECT DISTINCT date, date + CAST(age AS INTEGER) AS moment FROM r, range(43) AS ages(age)
  WHERE date <= DATE '2023-03-26' - 42
  UNION SELECT DISTINCT date, unnest([DATE '2023-03-26', DATE '9999-01-01']) FROM r
  WHERE date BETWEEN DATE '2023-03-26' - 41 AND DATE '2023-03-26'
),
standing AS (
  SELECT r.date, moment, cases FROM r JOIN moments AS m ON r.date = m.date AND arrived <= moment
  QUALIFY row_number() OVER (PARTITION BY location, r.date, moment ORDER BY received_at DESC, report_id DESC) = 1
),
known AS (SELECT date, moment, SUM(cases) AS cases FROM standing GROUP BY date, moment),
shares AS (
  SELECT moment - date AS age, SUM(cases) / NULLIF(CAST((
           SELECT SUM(cases) FROM known WHERE date <= DATE '2023-03-26' - 42 AND moment - date = 42) AS DOUBLE), 0) AS share
  FROM known WHERE date <= DATE '2023-03-26' - 42 GROUP BY 1
),
days AS (SELECT DATE '2023-03-26' - CAST(age AS INTEGER) AS date, age FROM range(42) AS ages(age))
SELECT d.date, CAST(COALESCE(k.cases, 0) AS BIGINT) AS known_cases,
       COALESCE(k.cases, 0) / NULLIF(share, 0) AS estimated_cases, CAST(COALESCE(f.cases, 0) AS BIGINT) AS final_cases
FROM days AS d LEFT JOIN shares USING (age)
LEFT JOIN known AS k ON k.date = d.date AND k.moment = DATE '2023-03-26'
LEFT JOIN known AS f ON f.date = d.date AND f.moment = DATE '9999-01-01'
