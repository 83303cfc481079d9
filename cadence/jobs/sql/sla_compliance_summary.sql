SELECT pipeline_name, count(*) AS runs, count(*) FILTER (WHERE sla_met) AS met, count(*) FILTER (WHERE NOT sla_met) AS missed,
    count(*) FILTER (WHERE actual_completion_time IS NULL) AS unfinished,
    count(*) FILTER (WHERE sla_met) / nullif(count(*) FILTER (WHERE sla_met IS NOT NULL), 0) AS compliance,
    avg(deviation_minutes) AS avg_deviation_minutes, max(deviation_minutes) AS max_deviation_minutes
FROM sla_log GROUP BY pipeline_name
