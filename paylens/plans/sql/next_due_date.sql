-- Earliest current-credit due date per customer inside April 2026, all accounts.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
)
SELECT customer_id, min(expected_date) AS next_due_date
FROM v WHERE rn = 1 AND customer_id IS NOT NULL
  AND expected_date >= DATE '2026-04-01' AND expected_date < DATE '2026-05-01'
GROUP BY customer_id
