SELECT accident_id, is_fatal AS label,
       CAST(is_rain AS DOUBLE) AS rain, CAST(is_weekend AS DOUBLE) AS weekend,
       CAST(age AS DOUBLE) / 10 AS age_per_10y, CAST(CASE WHEN gender_code = 1 THEN 1 ELSE 0 END AS DOUBLE) AS male,
       CAST(speed_limit AS DOUBLE) / 10 AS speed_per_10kmh,
       CAST(CASE WHEN time_period = 'early morning (00:00-05:59)' THEN 1 ELSE 0 END AS DOUBLE) AS period_early_morning,
       CAST(CASE WHEN time_period = 'morning (06:00-11:59)' THEN 1 ELSE 0 END AS DOUBLE) AS period_morning,
       CAST(CASE WHEN time_period = 'night (18:00-23:59)' THEN 1 ELSE 0 END AS DOUBLE) AS period_night,
       CAST(CASE WHEN vehicle_group = 'heavy' THEN 1 ELSE 0 END AS DOUBLE) AS vehicle_heavy,
       CAST(CASE WHEN vehicle_group = 'light truck' THEN 1 ELSE 0 END AS DOUBLE) AS vehicle_light_truck,
       CAST(CASE WHEN vehicle_group = 'motorcycle' THEN 1 ELSE 0 END AS DOUBLE) AS vehicle_motorcycle,
       CAST(CASE WHEN vehicle_group = 'slow vehicle' THEN 1 ELSE 0 END AS DOUBLE) AS vehicle_slow_vehicle,
       CAST(CASE WHEN vehicle_group = 'other' THEN 1 ELSE 0 END AS DOUBLE) AS vehicle_other
FROM model_rows
WHERE gender_code IN (1, 2) AND age IS NOT NULL AND speed_limit IS NOT NULL AND vehicle_group IS NOT NULL
