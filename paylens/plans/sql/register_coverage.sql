-- Register entries and account owners, matched by integer id.
WITH r AS (
  SELECT DISTINCT TRY_CAST(trim(customerid) AS BIGINT) AS customer_id FROM customer_register WHERE regexp_full_match(trim(customerid), '[0-9]+')
), a AS (
  SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id, count(DISTINCT account_id) AS n FROM loan_accounts
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') GROUP BY 1
)
SELECT coalesce(r.customer_id, a.customer_id) AS customer_id, r.customer_id IS NOT NULL AS in_register,
       coalesce(a.n, 0) > 0 AS has_account, CAST(coalesce(a.n, 0) AS BIGINT) AS n_accounts
FROM r FULL JOIN a ON a.customer_id = r.customer_id
