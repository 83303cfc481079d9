SELECT latest AS last_update, TIMESTAMPTZ '2027-01-07 00:00:00+00' AS check_timestamp,
    round(epoch_us(TIMESTAMPTZ '2027-01-07 00:00:00+00' - latest) / 3600000000.0, 2) AS hours_stale,
    24 AS max_allowed_hours
FROM (SELECT max(_loaded_at) AS latest FROM tracks_raw)
WHERE latest IS NOT NULL AND epoch_us(TIMESTAMPTZ '2027-01-07 00:00:00+00' - latest) > 24 * 3600000000
