-- Share of PAYG accounts still in service by region and months since opening, followed up to March 2026.
WITH ended AS (
  SELECT TRY_CAST(trim(account_id) AS BIGINT) AS account_id, date_trunc('month', max(status_date)) AS m
  FROM status_changes WHERE regexp_full_match(trim(account_id), '[0-9]+') AND lower(current_status) = 'repossession'
  GROUP BY 1 HAVING m <= DATE '2026-03-01'
), seen AS (
  SELECT company_region, m IS NOT NULL AS ended,
         date_diff('month', date_trunc('month', account_created_at), coalesce(m, DATE '2026-03-01')) AS months
  FROM (SELECT DISTINCT account_id, company_region, account_created_at FROM loan_accounts WHERE account_type = 'PAYG')
  LEFT JOIN ended USING (account_id)
), steps AS (
  SELECT DISTINCT company_region, months FROM seen WHERE ended AND months >= 0
), counts AS (
  SELECT s.company_region, s.months, count(*) AS at_risk, count(*) FILTER (WHERE ended AND seen.months = s.months) AS repossessed
  FROM steps s JOIN seen ON seen.company_region = s.company_region AND seen.months >= s.months GROUP BY ALL
)
SELECT company_region, CAST(months AS INTEGER) AS months_in_service, at_risk, repossessed,
       product(1 - repossessed / at_risk) OVER (PARTITION BY company_region ORDER BY months) AS in_service_share
FROM counts
