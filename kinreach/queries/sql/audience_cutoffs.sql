SELECT cid, log_day, count(*) OVER run AS scored, least(audience_size, scored) AS target, rounded AS cutoff,
       rank() OVER (run ORDER BY rounded) - 1 AS below, count(*) OVER (run ORDER BY rounded) AS at_or_below
FROM scores JOIN campaigns USING (cid)
WINDOW run AS (PARTITION BY cid, log_day)
QUALIFY row_number() OVER (run ORDER BY rounded) = target
