, placed AS (
    SELECT accident_id, date_diff('day', DATE '1970-01-01', date) * 1440 + hour * 60 + minute AS at, lon, lat
    FROM accidents
    WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND lon BETWEEN -180 AND 180
      AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0)
),
pairs AS (
    SELECT b.accident_id, a.accident_id AS primary_id, b.at - a.at AS minutes_after,
           2 * 6371000.0 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS distance_m
    FROM placed b JOIN placed a ON a.at BETWEEN b.at - 60 AND b.at - 1 AND abs(a.lat - b.lat) < 0.01
)
SELECT accident_id, count(*) AS earlier, first(primary_id ORDER BY minutes_after, distance_m, primary_id) AS primary_id,
       min(minutes_after) AS minutes_after, first(distance_m ORDER BY minutes_after, distance_m, primary_id) AS distance_m
FROM pairs WHERE distance_m <= 500 GROUP BY accident_id
