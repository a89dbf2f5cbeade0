SELECT log_day, agsid, ipcount, ipnum, bidiprate, siteiprate FROM users
