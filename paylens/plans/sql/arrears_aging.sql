-- Unpaid amount of due instalments per country and lateness bucket, with each bucket's share of the country.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), owed AS (
  SELECT account_id, country,
         CASE WHEN days_late IS NULL OR days_late < 1 THEN 'current' WHEN days_late < 30 THEN '1-29'
              WHEN days_late < 60 THEN '30-59' WHEN days_late < 90 THEN '60-89' ELSE '90+' END AS bucket,
         expected_amount - coalesce(final_amount_paid, 0) AS arrears
  FROM cc WHERE is_due = 1 AND expected_amount - coalesce(final_amount_paid, 0) > 0
), aged AS (
  SELECT country, bucket, count(*) AS instalments, count(DISTINCT account_id) AS accounts, sum(arrears) AS arrears
  FROM owed GROUP BY ALL
)
SELECT *, CASE WHEN sum(arrears) OVER (PARTITION BY country) <> 0 THEN arrears / sum(arrears) OVER (PARTITION BY country) END AS arrears_share
FROM aged
