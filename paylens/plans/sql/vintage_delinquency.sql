-- Delinquency by opening cohort and instalment number.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), coh AS (
  SELECT DISTINCT account_id, CAST(date_trunc('month', account_created_at) AS DATE) AS cohort FROM loan_accounts
)
SELECT k.cohort, c.payment_sequence, count(*) AS due_rows, count(*) FILTER (WHERE c.days_late >= 30) AS par30_rows,
       count(*) FILTER (WHERE c.days_late >= 30) / count(*) AS par30_rate
FROM cc c JOIN coh k ON k.account_id = c.account_id
WHERE c.is_due = 1 AND c.payment_sequence >= 1 GROUP BY ALL
