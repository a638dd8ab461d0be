-- Reported and date-derived lateness per current instalment.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT schedule_id, days_late AS dpd, CAST(final_paid_date - expected_date AS INTEGER) AS derived_dpd,
       CASE WHEN total_balance > 0 THEN 'Yes' ELSE 'No' END AS late_payment
FROM cc
