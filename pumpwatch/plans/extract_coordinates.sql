-- Station rows (retried copies once) with top-level coordinates beside the nested location.
SELECT DISTINCT ON (poll_id, seq) poll_id, seq, code, location,
       location.latitude AS latitude, location.longitude AS longitude
FROM station_records
