-- Current version of each owned instalment with its due month.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT schedule_id, customer_id, account_id, account_type, installment_type, payment_sequence, expected_date, month,
       expected_amount, final_amount_paid, final_paid_date, amount_due, days_late, total_balance, country, sync_timestamp
FROM cc
