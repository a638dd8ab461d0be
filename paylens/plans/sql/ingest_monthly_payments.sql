-- Kenyan monthly payment rows with empty customer types nulled.
SELECT customer_id, payment_month, nullif(customer_type, '') AS customer_type, total_payment_count, total_payment_amount
FROM monthly_payments WHERE country = 'kenya'
