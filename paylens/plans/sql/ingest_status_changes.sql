-- Status events with well-formed account ids and a default flag.
WITH st AS (
  SELECT TRY_CAST(trim(account_id) AS BIGINT) AS account_id, current_status, status_date,
         CASE WHEN lower(current_status) IN ('repossession', 'pending repossession', 'rejected', 'write off', 'refunded', 'arrears')
              THEN 1 ELSE 0 END AS account_status_in_default
  FROM status_changes WHERE regexp_full_match(trim(account_id), '[0-9]+')
)
SELECT account_id, current_status, status_date, CAST(account_status_in_default AS INTEGER) AS account_status_in_default FROM st
