SELECT log_day,
       count(*) FILTER (t.bidcount IS NULL) AS only_scoring,
       count(*) FILTER (s.bidcount IS NULL) AS only_training,
       count(s.bidcount + t.bidcount) AS in_both,
       count(*) FILTER (s.hourcount <> t.hourcount OR s.sitenum <> t.sitenum OR s.bidnum <> t.bidnum
                        OR s.bidhourrate <> t.bidhourrate OR s.sitehourrate <> t.sitehourrate) AS changed,
       count(*) FILTER (s.hourcount <> t.hourcount) AS changed_hourcount,
       count(*) FILTER (s.sitenum <> t.sitenum) AS changed_sitenum,
       count(*) FILTER (s.bidnum <> t.bidnum) AS changed_bidnum,
       count(*) FILTER (s.bidhourrate <> t.bidhourrate) AS changed_bidhourrate,
       count(*) FILTER (s.sitehourrate <> t.sitehourrate) AS changed_sitehourrate
FROM users s FULL JOIN training_users t USING (log_day, agsid)
GROUP BY log_day
