WITH snapshots AS (
    SELECT log_day, row_number() OVER (ORDER BY log_day) AS number, lead(log_day) OVER (ORDER BY log_day) AS next_day
    FROM idmap_lines GROUP BY log_day
)
SELECT agsid, aguserid, min(log_day) AS valid_from, last(next_day ORDER BY log_day) AS valid_to
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY agsid, aguserid ORDER BY log_day) AS streak
    FROM pairs JOIN snapshots USING (log_day)
)
GROUP BY agsid, aguserid, streak
