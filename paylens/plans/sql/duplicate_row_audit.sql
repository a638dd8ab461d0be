-- Repeated rows and conflicting keys per raw source.
SELECT 'credit_history' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT schedule_id FROM (SELECT DISTINCT * FROM credit_history) GROUP BY ALL HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, count(*) AS c FROM credit_history GROUP BY ALL)
UNION ALL
SELECT 'monthly_payments' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT customer_id, payment_month FROM (SELECT DISTINCT * FROM monthly_payments) GROUP BY ALL HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, count(*) AS c FROM monthly_payments GROUP BY ALL)
UNION ALL
SELECT 'device_telemetry' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT customer_id, device_timestamp_month FROM (SELECT DISTINCT * FROM device_telemetry) GROUP BY ALL HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, count(*) AS c FROM device_telemetry GROUP BY ALL)
UNION ALL
SELECT 'loan_accounts' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT account_id FROM (SELECT DISTINCT * FROM loan_accounts) GROUP BY ALL HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, count(*) AS c FROM loan_accounts GROUP BY ALL)
UNION ALL
SELECT 'status_changes' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT account_id, status_date FROM (SELECT DISTINCT * FROM status_changes) GROUP BY ALL HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, count(*) AS c FROM status_changes GROUP BY ALL)
