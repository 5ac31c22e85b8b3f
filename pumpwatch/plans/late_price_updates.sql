-- Price rows that arrive after a newer observation (by parsed lastupdated) of the same station and fuel.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     r AS (
       SELECT p.poll_id, p.seq, p.stationcode, p.fueltype, f.landed_at,
              CASE WHEN regexp_full_match(p.lastupdated, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(p.lastupdated, '%d/%m/%Y %H:%M:%S') END AS ts
       FROM p JOIN fuel_polls f ON p.poll_id = f.poll_id
       WHERE f.http_status = 200 AND f.body_error IS NULL AND p.stationcode IS NOT NULL AND p.fueltype IS NOT NULL),
     w AS (
       SELECT *, max(ts) OVER (PARTITION BY stationcode, fueltype ORDER BY landed_at NULLS FIRST, poll_id, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
       FROM r)
SELECT poll_id, seq, stationcode, fueltype, ts, prev_max FROM w WHERE ts IS NOT NULL AND ts < prev_max
