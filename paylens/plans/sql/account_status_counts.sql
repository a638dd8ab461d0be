-- Frequency of each account status.
SELECT current_account_status AS status, count(*) AS n FROM loan_accounts WHERE current_account_status IS NOT NULL GROUP BY 1
