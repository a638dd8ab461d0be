-- Customers moving between stored tiers month over month.
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, prediction_month ORDER BY created_at DESC) AS rn FROM prediction_log) WHERE rn = 1
)
SELECT b.prediction_month, a.risk_segment AS from_segment, b.risk_segment AS to_segment, count(*) AS customers
FROM f b JOIN f a ON a.customer_id = b.customer_id AND a.prediction_month = CAST(b.prediction_month - INTERVAL 1 MONTH AS DATE)
GROUP BY ALL
