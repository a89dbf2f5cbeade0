SELECT cid, log_day, agsid, aguserid, site, time, bid_hour::INT AS bid_hour, ip, browser, conversions AS weight
FROM training_bids JOIN pairs USING (log_day, aguserid) JOIN converter_rows USING (agsid)
