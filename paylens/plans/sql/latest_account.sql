-- Newest Kenyan account row per customer (ties to the greater account id).
WITH acc AS (
  SELECT DISTINCT *, TRY_CAST(trim(customer_id) AS BIGINT) AS cid
  FROM loan_accounts
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND company_region = 'kenya'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY updated_at DESC NULLS LAST, account_id DESC) AS rn FROM acc
)
SELECT cid AS customer_id, account_id, current_account_status, account_type AS product_type,
       account_created_at, phone_number
FROM ranked WHERE rn = 1
