-- Sums and median lateness per customer and month of current credit.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT customer_id, month, count(*) AS rows, sum(expected_amount) AS expected_total, sum(final_amount_paid) AS paid_total,
       sum(total_balance) AS balance_total, CAST(median(days_late) AS DOUBLE) AS median_days_late
FROM cc GROUP BY ALL
