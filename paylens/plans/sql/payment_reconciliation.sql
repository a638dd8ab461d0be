-- Raw payments per current instalment against its paid amount.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), per AS (
  SELECT schedule_id, count(*) AS payments, coalesce(sum(amount_paid), 0) AS paid FROM installment_payments
  WHERE schedule_id IS NOT NULL GROUP BY schedule_id
)
SELECT c.schedule_id, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, coalesce(p.paid, 0.0) AS paid_in_payments,
       c.final_amount_paid, c.final_amount_paid - coalesce(p.paid, 0.0) AS difference,
       c.final_amount_paid - coalesce(p.paid, 0.0) = 0 AS matched
FROM cc c LEFT JOIN per p ON p.schedule_id = c.schedule_id
WHERE c.final_amount_paid > 0 OR coalesce(p.payments, 0) > 0
