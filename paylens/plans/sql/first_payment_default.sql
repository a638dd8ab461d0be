-- First due instalment 30+ days late, by opening cohort and region.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL AND expected_date + 30 <= CAST(sync_timestamp AS DATE)
), acc AS (
  SELECT DISTINCT account_id, CAST(date_trunc('month', account_created_at) AS DATE) AS cohort, company_region AS region FROM loan_accounts
)
SELECT a.cohort, a.region, count(*) AS accounts, count(*) FILTER (WHERE c.days_late >= 30) AS fpd_accounts,
       count(*) FILTER (WHERE c.days_late >= 30) / count(*) AS fpd_rate
FROM cc c JOIN acc a ON a.account_id = c.account_id
WHERE c.payment_sequence = 1 AND c.is_due = 1 GROUP BY ALL
