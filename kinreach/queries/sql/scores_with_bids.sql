SELECT cid, log_day, agsid, bidcount, p0 FROM scores
