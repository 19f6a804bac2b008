SELECT accident_id, date, hour, minute, district, location, severity, deaths_24h, deaths_2_30d, injuries,
       weather_code, cause_code, first_vehicle_code, lon, lat
FROM accidents
ORDER BY date NULLS FIRST, hour NULLS FIRST, minute NULLS FIRST, accident_id
LIMIT 100 OFFSET 0
