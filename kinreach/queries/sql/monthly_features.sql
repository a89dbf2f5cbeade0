SELECT strftime(log_day, '%Y-%m') AS period, agsid,
       hourcount, sitecount, sitenum, bidcount, bidnum, bidhourrate, sitehourrate
FROM all_features WHERE basis = 'month'
