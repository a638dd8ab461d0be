-- Due instalments per due month with late, missed and partial counts.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT month, count(*) AS instalments, count(*) FILTER (WHERE days_late >= 30) AS par30,
       count(*) FILTER (WHERE final_amount_paid = 0) AS missed,
       count(*) FILTER (WHERE final_amount_paid > 0 AND final_amount_paid < expected_amount) AS partial,
       sum(expected_amount) AS expected_total, sum(final_amount_paid) AS paid_total,
       count(*) FILTER (WHERE days_late >= 30) / count(*) AS par30_rate
FROM cc WHERE is_due = 1 GROUP BY month
