SELECT log_day, agsid, hourcount, sitecount, sitenum, bidcount, bidnum, bidhourrate, sitehourrate FROM users
