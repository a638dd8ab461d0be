-- State of each instalment's account at the end of the month before it fell due, from all pairs of its instalments.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT schedule_id, account_id, customer_id, expected_date, expected_amount FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), pay AS (
  SELECT schedule_id, account_id, paid_date, amount_paid FROM installment_payments WHERE schedule_id IS NOT NULL AND amount_paid IS NOT NULL
), judged AS (
  SELECT *, CAST(date_trunc('month', expected_date) AS DATE) - 1 AS as_of FROM cc WHERE expected_date + 30 <= DATE '2026-03-11'
), dates AS (
  SELECT DISTINCT account_id, as_of FROM judged
), known AS (
  SELECT d.account_id, d.as_of, c.schedule_id, c.expected_date, c.expected_amount,
         coalesce((SELECT sum(p.amount_paid) FROM pay p WHERE p.schedule_id = c.schedule_id AND p.paid_date <= d.as_of), 0) AS paid
  FROM dates d JOIN cc c ON c.account_id = d.account_id AND c.expected_date <= d.as_of
), state AS (
  SELECT account_id, as_of, count(*) AS n, sum(greatest(expected_amount - paid, 0)) AS overdue,
         max(CASE WHEN paid < expected_amount THEN as_of - expected_date END) AS late
  FROM known GROUP BY ALL
)
SELECT j.schedule_id, j.account_id, j.customer_id, j.as_of, coalesce(s.n, 0) AS known_instalments,
       CAST(coalesce(s.overdue, 0) AS DOUBLE) AS overdue_amount, CAST(coalesce(s.late, 0) AS INTEGER) AS max_days_late,
       CAST(coalesce((SELECT sum(p.amount_paid) FROM pay p WHERE p.account_id = j.account_id AND p.paid_date <= j.as_of
                      AND p.paid_date >= date_trunc('month', j.as_of) - INTERVAL 2 MONTH), 0) AS DOUBLE) AS paid_3m,
       CAST(coalesce((SELECT sum(p.amount_paid) FROM pay p WHERE p.schedule_id = j.schedule_id AND p.paid_date < j.expected_date + 30), 0) < j.expected_amount AS INTEGER) AS par30
FROM judged j LEFT JOIN state s USING (account_id, as_of)
