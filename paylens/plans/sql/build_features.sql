-- Labelled 13-feature panel: lag and strict 3/6-row features, next-row label.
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
), f AS (
SELECT customer_id, seq, account_id, schedule_id, month,
       lag(payment_ratio) OVER w AS payment_ratio_1m,
       CASE WHEN count(payment_ratio) OVER w3 = 3 THEN avg(payment_ratio) OVER w3 END AS avg_payment_ratio_3m,
       CASE WHEN count(payment_ratio) OVER w6 = 6 THEN avg(payment_ratio) OVER w6 END AS avg_payment_ratio_6m,
       CASE WHEN count(missed_payment) OVER w3 = 3 THEN CAST(sum(missed_payment) OVER w3 AS DOUBLE) END AS missed_payments_3m,
       CASE WHEN count(missed_payment) OVER w6 = 6 THEN CAST(sum(missed_payment) OVER w6 AS DOUBLE) END AS missed_payments_6m,
       CASE WHEN count(partial_payment) OVER w3 = 3 THEN CAST(sum(partial_payment) OVER w3 AS DOUBLE) END AS partial_payments_3m,
       CASE WHEN count(payment_gap) OVER w3 = 3 THEN avg(payment_gap) OVER w3 END AS avg_gap_3m,
       CASE WHEN count(total_balance) OVER w3 = 3 THEN avg(total_balance) OVER w3 END AS avg_balance_3m,
       CASE WHEN count(total_payment_count) OVER w3 = 3 THEN CAST(sum(total_payment_count) OVER w3 AS DOUBLE) END AS payment_count_3m,
       CASE WHEN count(total_payment_amount) OVER w3 = 3 THEN CAST(sum(total_payment_amount) OVER w3 AS DOUBLE) END AS payment_amount_3m,
       lag(days_late) OVER w AS days_late_last_month,
       CASE WHEN count(days_late) OVER w3 = 3 THEN max(days_late) OVER w3 END AS max_days_late_3m,
       CASE WHEN count(days_late) OVER w6 = 6 THEN max(days_late) OVER w6 END AS max_days_late_6m,
       CAST(lead(par30) OVER w AS INTEGER) AS par30_next_month,
       lead(seq) OVER w IS NULL AS is_last
FROM h
WINDOW w AS (PARTITION BY customer_id ORDER BY seq),
       w3 AS (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, seq, account_id, schedule_id, month, payment_ratio_1m, avg_payment_ratio_3m, avg_payment_ratio_6m, missed_payments_3m, missed_payments_6m, partial_payments_3m, avg_gap_3m, avg_balance_3m, payment_count_3m, payment_amount_3m, days_late_last_month, max_days_late_3m, max_days_late_6m, par30_next_month
FROM f WHERE par30_next_month IS NOT NULL
