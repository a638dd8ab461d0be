-- Rows, distinct customers and date range of each raw source.
SELECT 'credit_history' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(expected_date) AS first_date, max(expected_date) AS last_date FROM credit_history
UNION ALL SELECT 'monthly_payments', count(*), count(DISTINCT customer_id), min(payment_month), max(payment_month) FROM monthly_payments
UNION ALL SELECT 'device_telemetry', count(*), count(DISTINCT customer_id), min(device_timestamp_month), max(device_timestamp_month) FROM device_telemetry
UNION ALL SELECT 'loan_accounts', count(*),
       count(DISTINCT CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END),
       min(CAST(account_created_at AS DATE)), max(CAST(account_created_at AS DATE)) FROM loan_accounts
