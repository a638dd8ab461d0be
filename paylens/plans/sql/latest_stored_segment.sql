-- Latest stored prediction per customer.
SELECT customer_id, prediction_month, par30_probability, risk_segment, action, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY prediction_month DESC, created_at DESC) AS rn FROM prediction_log
) WHERE rn = 1
