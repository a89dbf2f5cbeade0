SELECT log_day, agsid, aguserid FROM pairs
