-- Device usage of each customer and account over the whole span of its usage months.
WITH st AS (
  SELECT TRY_CAST(trim(account_id) AS BIGINT) AS account_id, current_status, status_date,
         CASE WHEN lower(current_status) IN ('repossession', 'pending repossession', 'rejected', 'write off', 'refunded', 'arrears')
              THEN 1 ELSE 0 END AS account_status_in_default
  FROM status_changes WHERE regexp_full_match(trim(account_id), '[0-9]+')
), lr AS (
  SELECT account_id, max(status_date) AS repossession_date FROM st
  WHERE lower(current_status) = 'repossession' AND status_date IS NOT NULL GROUP BY account_id
), acc AS (
  SELECT *, TRY_CAST(trim(customer_id) AS BIGINT) AS cid FROM loan_accounts WHERE regexp_full_match(trim(customer_id), '[0-9]+')
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY updated_at DESC NULLS LAST, account_id DESC) AS rn FROM acc)
  WHERE rn = 1 AND company_region = 'kenya'
), periods AS (
  SELECT lr.account_id, n.cid AS customer_id, CAST(date_trunc('month', lr.repossession_date) AS DATE) AS repossession_month,
         CAST(date_trunc('month', n.account_created_at) AS DATE) AS created_month
  FROM lr JOIN newest n ON n.account_id = lr.account_id
), tel AS (
  SELECT customer_id, device_timestamp_month, days_with_data, total_time_interval_mins, avg_time_interval_mins,
         avg_energy_consumption_kwh, total_energy_consumption_kwh
  FROM device_telemetry WHERE nullif(country, '') = 'kenya'
), ins AS (
  SELECT t.*, p.account_id, p.created_month, p.repossession_month
  FROM tel t LEFT JOIN periods p ON p.customer_id = t.customer_id
  WHERE p.account_id IS NULL OR (p.created_month <= t.device_timestamp_month AND t.device_timestamp_month <= p.repossession_month)
), g AS (
  SELECT customer_id, account_id, min(device_timestamp_month) AS first_month, max(device_timestamp_month) AS last_month,
         sum(days_with_data) AS d, sum(total_time_interval_mins) AS m, stddev_samp(days_with_data) AS s,
         avg(total_energy_consumption_kwh) AS e, date_diff('day', min(device_timestamp_month), max(device_timestamp_month)) AS span
  FROM ins GROUP BY customer_id, account_id
)
SELECT customer_id, account_id, first_month, last_month, CAST(round_even(CAST(d / greatest(span, 1) AS DOUBLE), 2) AS DOUBLE) AS pct_times_used,
       CAST(round_even(CAST(m / greatest(span * 1440, 1) AS DOUBLE), 2) AS DOUBLE) AS normalized_time_usage, CAST(greatest(span, 1) - d AS DOUBLE) AS inactive_days,
       CAST(round_even(CAST(s AS DOUBLE), 2) AS DOUBLE) AS std_dayswithdata, CAST(round_even(CAST(e AS DOUBLE), 2) AS DOUBLE) AS mean_energy
FROM g
