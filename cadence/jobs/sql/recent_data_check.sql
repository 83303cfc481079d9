SELECT latest AS latest_value, TIMESTAMPTZ '2027-01-05 00:00:00+00' AS threshold,
    coalesce(latest >= TIMESTAMPTZ '2027-01-05 00:00:00+00', false) AS passed
FROM (SELECT max(_loaded_at) AS latest FROM tracks_raw)
