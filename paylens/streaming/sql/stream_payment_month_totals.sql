-- Payment count and amount per account and payment month.
SELECT account_id, CAST(date_trunc('month', paid_date) AS DATE) AS month, count(*) AS payments,
       coalesce(sum(amount_paid), 0.0) AS amount
FROM installment_payments GROUP BY ALL
