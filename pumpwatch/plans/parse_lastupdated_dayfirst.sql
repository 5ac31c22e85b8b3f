-- Lenient day-first parse: white space after colons removed, day, month and hour may be unpadded.
WITH p AS (
  SELECT DISTINCT ON (poll_id, seq) poll_id, seq, lastupdated,
         regexp_replace(lastupdated, ':\s+', ':', 'g') AS t
  FROM price_records
), parts AS (
  SELECT *, regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$',
                           ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS x
  FROM p
)
SELECT poll_id, seq, lastupdated,
       CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(lpad(x.d, 2, '0') || '/' || lpad(x.m, 2, '0') || '/' || x.y || ' ' ||
                              lpad(x.hh, 2, '0') || ':' || x.mi || ':' || x.ss, '%d/%m/%Y %H:%M:%S') END AS ts
FROM parts
