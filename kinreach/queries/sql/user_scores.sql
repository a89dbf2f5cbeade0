SELECT cid, log_day, agsid, p0 FROM scores
