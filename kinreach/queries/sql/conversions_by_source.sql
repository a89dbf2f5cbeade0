SELECT cid, log_day, channel, device, count(*) AS conversions,
       count(DISTINCT evid) FILTER (evid <> '') AS events,
       count(DISTINCT agsid) AS converters,
       count(DISTINCT agsid) FILTER (log_day = first_day) AS new_converters
FROM conversion_rows JOIN converter_rows USING (cid, agsid)
GROUP BY cid, log_day, channel, device
