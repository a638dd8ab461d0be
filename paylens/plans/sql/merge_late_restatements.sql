-- Instalments whose stored version is replaced by a version synced on or after 2026-03-12.
WITH before AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn
                 FROM credit_history WHERE sync_timestamp < TIMESTAMP '2026-03-12 00:00:00') WHERE rn = 1
), after AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY sync_timestamp DESC) AS rn
                 FROM credit_history) WHERE rn = 1
)
SELECT b.schedule_id, b.final_amount_paid AS old_paid, a.final_amount_paid AS new_paid,
       CASE WHEN isnan(b.days_late) THEN NULL ELSE b.days_late END AS old_days_late,
       CASE WHEN isnan(a.days_late) THEN NULL ELSE a.days_late END AS new_days_late,
       b.sync_timestamp AS old_sync, a.sync_timestamp AS new_sync
FROM before b JOIN after a ON a.schedule_id = b.schedule_id
WHERE a.sync_timestamp >= TIMESTAMP '2026-03-12 00:00:00'
