-- Raw payments with their schedule row and current instalment state.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT p.payment_id, p.account_id, p.schedule_id, p.amount_paid, p.paid_date, s.customer_id, s.expected_amount, s.expected_date,
       CAST(date_trunc('month', s.expected_date) AS DATE) AS month, c.final_amount_paid, c.days_late
FROM installment_payments p
LEFT JOIN installment_schedules s ON s.schedule_id = p.schedule_id
LEFT JOIN cc c ON c.schedule_id = p.schedule_id
