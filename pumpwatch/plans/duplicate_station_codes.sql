-- Polls listing a station code more than once, with the number of distinct variants.
WITH s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records)
SELECT poll_id, code, count(*) AS n_rows,
       count(DISTINCT (brandid, stationid, brand, name, address, location, isAdBlueAvailable)) AS n_variants
FROM s
GROUP BY poll_id, code
HAVING count(*) > 1
