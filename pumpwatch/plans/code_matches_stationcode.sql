-- Per readable poll: code equals stationcode on every left-joined record (true when there are none).
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     r AS (SELECT p.poll_id, coalesce(p.stationcode = s.code, false) AS eq
           FROM p LEFT JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code)
SELECT f.poll_id, coalesce(bool_and(r.eq), true) AS all_equal
FROM fuel_polls f LEFT JOIN r ON f.poll_id = r.poll_id
WHERE f.http_status = 200 AND f.body_error IS NULL
GROUP BY f.poll_id
