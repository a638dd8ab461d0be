-- Stored tiers per prediction month against realised 30+ day lateness that month.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL AND expected_date + 30 <= CAST(sync_timestamp AS DATE)
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, prediction_month ORDER BY created_at DESC) AS k FROM prediction_log) WHERE k = 1
), o AS (
  SELECT customer_id, month, max(CASE WHEN days_late >= 30 THEN 1 ELSE 0 END) AS defaulted FROM cc GROUP BY ALL
)
SELECT f.prediction_month, f.risk_segment, count(*) AS customers, CAST(sum(o.defaulted) AS BIGINT) AS defaulted,
       sum(o.defaulted) / count(*) AS default_rate
FROM f JOIN o ON o.customer_id = f.customer_id AND o.month = f.prediction_month GROUP BY ALL
