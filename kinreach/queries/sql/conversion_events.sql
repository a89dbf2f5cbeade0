SELECT cid, agsid, evid, folder_hour AS first_hour, channel, device, count(*) OVER one_event AS deliveries
FROM conversion_rows
WINDOW one_event AS (PARTITION BY cid, agsid, evid)
QUALIFY row_number() OVER (one_event ORDER BY folder_hour, channel, device) = 1
