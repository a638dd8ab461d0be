-- Transitions of consecutive due instalments of an account between lateness buckets.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), s AS (
  SELECT month, lag(CASE WHEN days_late IS NULL OR days_late < 1 THEN 'current' WHEN days_late < 30 THEN '1-29' WHEN days_late < 60 THEN '30-59' WHEN days_late < 90 THEN '60-89' ELSE '90+' END) OVER (PARTITION BY account_id ORDER BY payment_sequence, expected_date, schedule_id) AS from_bucket, CASE WHEN days_late IS NULL OR days_late < 1 THEN 'current' WHEN days_late < 30 THEN '1-29' WHEN days_late < 60 THEN '30-59' WHEN days_late < 90 THEN '60-89' ELSE '90+' END AS to_bucket
  FROM cc WHERE is_due = 1 AND payment_sequence >= 1
)
SELECT month, from_bucket, to_bucket, count(*) AS transitions FROM s WHERE from_bucket IS NOT NULL GROUP BY ALL
