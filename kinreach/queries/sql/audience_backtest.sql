SELECT cid, log_day, count(*) AS prospects, count(first_day) AS later_converters,
       count(*) FILTER (is_member) AS members, count(first_day) FILTER (is_member) AS hits,
       hits / nullif(later_converters, 0) AS recall,
       (hits / members) / nullif(later_converters / prospects, 0) AS lift
FROM (
    SELECT *, row_number() OVER (PARTITION BY cid, log_day ORDER BY rounded, agsid) <= audience_size AS is_member
    FROM scores JOIN campaigns USING (cid)
    WHERE first_day IS NULL OR first_day > log_day
)
GROUP BY cid, log_day
