-- Report lines per feed by days from the reported day to arrival.
WITH lines AS (
  SELECT DISTINCT ON (report_id) 'outcome_feed' AS feed, report_id, received_at, date FROM outcome_feed
  UNION ALL
  SELECT DISTINCT ON (report_id) 'vaccination_feed' AS feed, report_id, received_at, date FROM vaccination_feed
)
SELECT feed,
       CAST(date_diff('day', CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(trim(date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(trim(date), '%m/%d/%Y') AS DATE) END, CAST(received_at AS DATE)) AS BIGINT) AS lateness_days,
       COUNT(DISTINCT report_id) AS reports
FROM lines
GROUP BY 1, 2
