-- Paid over expected amount of due instalments per country and due month.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT country, month, count(*) AS instalments, sum(expected_amount) AS expected_total, sum(final_amount_paid) AS paid_total,
       CASE WHEN sum(expected_amount) <> 0 THEN sum(final_amount_paid) / sum(expected_amount) END AS efficiency
FROM cc WHERE is_due = 1 GROUP BY ALL
