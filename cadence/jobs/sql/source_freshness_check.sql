SELECT latest AS latest_loaded_at,
    round(epoch_us(TIMESTAMPTZ '2027-01-07 00:00:00+00' - latest) / 3600000000.0, 2) AS age_hours,
    CASE WHEN latest IS NULL THEN 'error'
         WHEN epoch_us(TIMESTAMPTZ '2027-01-07 00:00:00+00' - latest) > 48 * 3600000000 THEN 'error'
         WHEN epoch_us(TIMESTAMPTZ '2027-01-07 00:00:00+00' - latest) > 24 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(_loaded_at) AS latest FROM tracks_raw)
