-- Customers stored as Medium or High risk with the last five rows of their repayment history.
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
), h AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month DESC, expected_date DESC, schedule_id DESC,
            total_payment_amount DESC NULLS LAST, total_payment_count DESC NULLS LAST) AS recency
  FROM h0
), p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY prediction_month DESC, created_at DESC) AS rn FROM prediction_log
  ) WHERE rn = 1 AND risk_segment IN ('Medium', 'High')
)
SELECT p.customer_id, CAST(coalesce(h.recency, 0) AS INTEGER) AS recency, p.phone_number, p.risk_segment, p.action,
       p.expected_date AS next_due_date, h.expected_date, h.expected_amount, h.final_amount_paid, h.days_late
FROM p LEFT JOIN h ON h.customer_id = p.customer_id AND h.recency <= 5
