-- Days with data, minutes and energy per customer and month.
SELECT customer_id, device_timestamp_month, count(*) AS rows, CAST(coalesce(sum(days_with_data), 0) AS BIGINT) AS days_with_data,
       CAST(coalesce(sum(total_time_interval_mins), 0) AS BIGINT) AS total_time_interval_mins,
       coalesce(sum(total_energy_consumption_kwh), 0.0) AS total_energy_consumption_kwh
FROM device_telemetry WHERE nullif(country, '') = 'kenya' GROUP BY ALL
