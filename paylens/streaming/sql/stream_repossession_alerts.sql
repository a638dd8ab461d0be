-- First default date and default event count per account with a well-formed id.
SELECT TRY_CAST(trim(account_id) AS BIGINT) AS account_id, min(status_date) AS first_default_date, count(*) AS default_events
FROM status_changes
WHERE regexp_full_match(trim(account_id), '[0-9]+')
  AND lower(current_status) IN ('repossession', 'pending repossession', 'rejected', 'write off', 'refunded', 'arrears')
GROUP BY 1
