-- Instalments that were not paid in full within 30 days of their due date.
WITH paid AS (
  SELECT s.schedule_id, sum(p.amount_paid) AS paid
  FROM installment_payments p JOIN installment_schedules s ON s.schedule_id = p.schedule_id AND p.paid_date < s.expected_date + 30
  GROUP BY ALL
)
SELECT s.schedule_id, s.customer_id, s.expected_date + 30 AS alert_date, s.expected_amount - coalesce(p.paid, 0) AS unpaid_amount
FROM installment_schedules s LEFT JOIN paid p USING (schedule_id)
WHERE s.expected_date + 30 <= DATE '2026-03-11' AND s.expected_amount - coalesce(p.paid, 0) > 0
