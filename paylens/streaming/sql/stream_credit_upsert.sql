-- Final current-credit table kept by the stream: identical to the batch loader's table.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
)
SELECT schedule_id, customer_id, account_id, account_type, installment_type, payment_sequence, expected_date,
       CAST(date_trunc('month', expected_date) AS DATE) AS month, expected_amount, final_amount_paid, final_paid_date,
       amount_due, CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late, total_balance, country, sync_timestamp
FROM v WHERE rn = 1 AND customer_id IS NOT NULL
