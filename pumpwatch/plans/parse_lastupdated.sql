-- Strict dd/MM/yyyy HH:mm:ss parse; any other shape or an impossible date gives null.
SELECT DISTINCT ON (poll_id, seq) poll_id, seq, lastupdated,
       CASE WHEN regexp_full_match(lastupdated, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') END AS ts
FROM price_records
