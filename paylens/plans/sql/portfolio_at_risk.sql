-- Share of outstanding balance on 30+ days late accounts per country and month.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), cc AS (
  SELECT * REPLACE (CASE WHEN isnan(days_late) THEN NULL ELSE days_late END AS days_late),
         CAST(date_trunc('month', expected_date) AS DATE) AS month
  FROM v WHERE rn = 1 AND customer_id IS NOT NULL AND expected_date + 30 <= CAST(sync_timestamp AS DATE)
), per AS (
  SELECT * FROM (SELECT account_id, country, month, total_balance, days_late,
                        row_number() OVER (PARTITION BY account_id, country, month ORDER BY expected_date DESC, schedule_id DESC) AS k
                 FROM cc) WHERE k = 1
)
SELECT country, month, count(*) AS accounts, count(*) FILTER (WHERE days_late >= 30) AS accounts_at_risk,
       sum(total_balance) AS balance, sum(CASE WHEN days_late >= 30 THEN total_balance ELSE 0 END) AS balance_at_risk,
       CASE WHEN sum(total_balance) <> 0 THEN sum(CASE WHEN days_late >= 30 THEN total_balance ELSE 0 END) / sum(total_balance) END AS par30_ratio
FROM per GROUP BY ALL
