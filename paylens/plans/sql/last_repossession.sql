-- Latest repossession date per account.
WITH st AS (
  SELECT TRY_CAST(trim(account_id) AS BIGINT) AS account_id, current_status, status_date,
         CASE WHEN lower(current_status) IN ('repossession', 'pending repossession', 'rejected', 'write off', 'refunded', 'arrears')
              THEN 1 ELSE 0 END AS account_status_in_default
  FROM status_changes WHERE regexp_full_match(trim(account_id), '[0-9]+')
)
SELECT account_id, max(status_date) AS repossession_date FROM st
WHERE lower(current_status) = 'repossession' AND status_date IS NOT NULL GROUP BY account_id
