SELECT cid, agsid, count(*) OVER converter AS conversions, min(folder_hour) OVER converter AS first_hour,
       folder_hour AS last_hour, channel, device
FROM conversion_rows
WINDOW converter AS (PARTITION BY cid, agsid)
QUALIFY row_number() OVER (converter ORDER BY folder_hour DESC, evid DESC, channel DESC, device DESC) = 1
