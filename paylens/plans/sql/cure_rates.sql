-- Accounts 30+ days late in a month that are current within their next three due months.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL
), m AS (
  SELECT account_id, month, bool_or(coalesce(days_late >= 30, false)) AS late,
         bool_and(coalesce(days_late < 1 AND final_amount_paid >= expected_amount, false)) AS now_current
  FROM cc WHERE is_due = 1 GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month) AS k FROM m
), c AS (
  SELECT account_id, min(country) AS country FROM cc WHERE is_due = 1 GROUP BY ALL
), j AS (
  SELECT country, a.month, count(*) AS later, bool_or(b.now_current) AS cured
  FROM n a JOIN n b ON a.account_id = b.account_id AND b.k BETWEEN a.k + 1 AND a.k + 3
  JOIN c ON c.account_id = a.account_id WHERE a.late GROUP BY country, a.account_id, a.month
)
SELECT country, month, count(*) AS late_accounts, count(*) FILTER (cured) AS cured_accounts,
       count(*) FILTER (cured) / count(*) AS cure_rate
FROM j WHERE later = 3 GROUP BY ALL
