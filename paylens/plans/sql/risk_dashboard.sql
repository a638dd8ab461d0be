-- Customers and money at risk by prediction month, account status and risk tier; NULL stands for all.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history)
  WHERE rn = 1 AND customer_id IS NOT NULL
), due AS (
  SELECT customer_id, CAST(date_trunc('month', expected_date) AS DATE) AS month, sum(expected_amount) AS due FROM cc GROUP BY ALL
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, prediction_month ORDER BY created_at DESC) AS rn FROM prediction_log)
  WHERE rn = 1
)
SELECT p.prediction_month, current_account_status, risk_segment, count(*) AS customers, avg(par30_probability) AS mean_probability,
       sum(coalesce(due, 0)) AS due_amount, sum(par30_probability * coalesce(due, 0)) AS amount_at_risk
FROM p LEFT JOIN due ON due.customer_id = p.customer_id AND due.month = p.prediction_month
GROUP BY GROUPING SETS ((p.prediction_month, current_account_status, risk_segment), (p.prediction_month, current_account_status),
                        (p.prediction_month, risk_segment), (p.prediction_month))
