-- Customers whose newest account is Kenyan and who hold a scorable PAYG account.
WITH acc AS (
  SELECT *, TRY_CAST(trim(customer_id) AS BIGINT) AS cid FROM loan_accounts WHERE regexp_full_match(trim(customer_id), '[0-9]+')
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY updated_at DESC NULLS LAST, account_id DESC) AS rn FROM acc)
  WHERE rn = 1 AND company_region = 'kenya'
)
SELECT cid AS customer_id, account_id AS newest_account_id FROM newest n
WHERE EXISTS (SELECT 1 FROM acc a WHERE a.cid = n.cid AND a.account_type = 'PAYG'
              AND a.current_account_status IN ('Current', 'Arrears', 'Pending Repossession'))
