SELECT log_day, agsid, hourcount, hournum, uacount, uanum FROM users
