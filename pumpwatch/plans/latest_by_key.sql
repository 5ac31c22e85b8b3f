-- The last-arrived price row per (stationcode, fueltype), nulls as their own group; late data wins.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records)
SELECT p.stationcode, p.fueltype, p.poll_id, p.seq, p.price, p.lastupdated
FROM p JOIN fuel_polls f ON p.poll_id = f.poll_id
QUALIFY row_number() OVER (PARTITION BY p.stationcode, p.fueltype
                           ORDER BY f.landed_at DESC NULLS LAST, p.poll_id DESC, p.seq DESC) = 1
