-- Chosen-account repayment history up to the 2026-03-01 cutoff with payment totals and flags.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT schedule_id, customer_id, account_id, CAST(date_trunc('month', expected_date) AS DATE) AS month,
         expected_date, expected_amount, final_amount_paid,
         CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late, total_balance
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), acc AS (
  SELECT *, TRY_CAST(trim(customer_id) AS BIGINT) AS cid FROM loan_accounts
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND company_region = 'kenya'
), chosen AS (
  SELECT cid, account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY updated_at DESC NULLS LAST, account_id DESC) AS rn FROM acc
  ) WHERE rn = 1
), pay AS (
  SELECT DISTINCT customer_id, payment_month, total_payment_count, total_payment_amount
  FROM monthly_payments WHERE country = 'kenya'
), h0 AS (
  SELECT c.*, p.total_payment_count, p.total_payment_amount
  FROM cc c
  JOIN chosen a ON c.customer_id = a.cid AND c.account_id = a.account_id
  LEFT JOIN pay p ON p.customer_id = c.customer_id AND p.payment_month = c.month
  WHERE c.month <= DATE '2026-03-01'
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY month, expected_date, schedule_id,
            total_payment_amount NULLS FIRST, total_payment_count NULLS FIRST) AS INTEGER) AS seq,
       account_id, schedule_id, month, expected_date, expected_amount, final_amount_paid, days_late,
       total_balance, total_payment_count, total_payment_amount,
       CASE WHEN days_late >= 30 THEN 1 ELSE 0 END AS par30,
       CASE WHEN final_amount_paid = 0 THEN 1 ELSE 0 END AS missed_payment,
       CASE WHEN final_amount_paid <> 0 AND final_amount_paid < expected_amount THEN 1 ELSE 0 END AS partial_payment,
       CASE WHEN expected_amount IS NOT NULL AND expected_amount <> 0 THEN final_amount_paid / expected_amount ELSE 0 END AS payment_ratio,
       expected_amount - final_amount_paid AS payment_gap
FROM h0
