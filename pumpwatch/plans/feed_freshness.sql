WITH usable AS (
  SELECT feed, landed_at, epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY feed ORDER BY landed_at) AS gap
  FROM fuel_polls p
  WHERE http_status = 200 AND body_error IS NULL AND landed_at IS NOT NULL
    AND EXISTS (FROM station_records s WHERE s.poll_id = p.poll_id)
    AND EXISTS (FROM price_records r WHERE r.poll_id = p.poll_id)
), landed AS (
  SELECT feed, max(landed_at) AS last_usable_at, max(gap) / 1e6 AS max_gap_s FROM usable GROUP BY feed
), lags AS (
  SELECT feed, (epoch_us(landed_at) - epoch_us(requested_at)) / 1e6 AS lag,
    row_number() OVER (PARTITION BY feed ORDER BY landed_at IS NULL, requested_at DESC, poll_id DESC) AS place
  FROM fuel_polls
), latest AS (SELECT greatest(max(requested_at), max(landed_at)) AS as_of FROM fuel_polls)
SELECT feed, as_of, max(lag) FILTER (place = 1) AS last_lag_s, max(lag) AS max_lag_s, any_value(last_usable_at) AS last_usable_at,
  (epoch_us(as_of) - epoch_us(any_value(last_usable_at))) / 1e6 AS gap_s, any_value(max_gap_s) AS max_gap_s
FROM lags LEFT JOIN landed USING (feed) CROSS JOIN latest
GROUP BY feed, as_of
