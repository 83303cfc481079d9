-- with: warehouse_models
SELECT latest AS latest_load,
    coalesce(round(epoch_us(TIMESTAMP '2027-01-07 00:00:00' - latest) / 3600000000.0, 2), 999.0) AS hours_since_load,
    24 AS sla_hours,
    coalesce(round(epoch_us(TIMESTAMP '2027-01-07 00:00:00' - latest) / 3600000000.0, 2), 999.0) <= 24 AS sla_met
FROM (SELECT max(_processed_at) AS latest FROM fct)
