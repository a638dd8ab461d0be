-- Payments that name no instalment, spread over their account's open instalments, oldest first.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn FROM credit_history
), paid AS (
  SELECT schedule_id, sum(CAST(amount_paid AS DECIMAL(18, 6))) AS paid FROM installment_payments WHERE schedule_id IS NOT NULL GROUP BY ALL
), o AS (
  SELECT account_id, schedule_id, expected_date, CAST(expected_amount AS DECIMAL(18, 6)) - coalesce(paid, 0) AS amount
  FROM v LEFT JOIN paid USING (schedule_id) WHERE rn = 1 AND customer_id IS NOT NULL
), owed AS (
  SELECT *, sum(amount) OVER (PARTITION BY account_id ORDER BY expected_date, schedule_id) AS upto FROM o WHERE amount > 0
), given AS (
  SELECT payment_id, account_id, CAST(amount_paid AS DECIMAL(18, 6)) AS amount,
         sum(CAST(amount_paid AS DECIMAL(18, 6))) OVER (PARTITION BY account_id ORDER BY paid_date, payment_id) AS upto
  FROM installment_payments WHERE schedule_id IS NULL AND amount_paid > 0
), parts AS (
  SELECT payment_id, schedule_id, g.account_id, least(g.upto, w.upto) - greatest(g.upto - g.amount, w.upto - w.amount) AS part
  FROM given g JOIN owed w ON w.account_id = g.account_id AND w.upto - w.amount < g.upto AND g.upto - g.amount < w.upto
), rest AS (
  SELECT g.payment_id, CAST(NULL AS BIGINT) AS schedule_id, g.account_id, g.amount - coalesce(s.used, 0) AS part
  FROM given g LEFT JOIN (SELECT payment_id, sum(part) AS used FROM parts GROUP BY ALL) s USING (payment_id)
)
SELECT payment_id, schedule_id, account_id, CAST(part AS DOUBLE) AS allocated_amount
FROM (SELECT * FROM parts UNION ALL SELECT * FROM rest) WHERE part > 0
