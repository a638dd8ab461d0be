-- Kenyan monthly device usage rows.
SELECT customer_id, device_timestamp_month, days_with_data, total_time_interval_mins, avg_time_interval_mins,
       avg_energy_consumption_kwh, total_energy_consumption_kwh
FROM device_telemetry WHERE nullif(country, '') = 'kenya'
