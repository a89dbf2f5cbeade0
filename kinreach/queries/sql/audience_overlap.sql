WITH sizes AS (SELECT cid, run_day, count(*) AS size FROM members GROUP BY ALL)
SELECT a.run_day, a.cid AS cid_a, b.cid AS cid_b, a.size AS size_a, b.size AS size_b, coalesce(common, 0) AS shared,
       shared / (size_a + size_b - shared) AS jaccard
FROM sizes a JOIN sizes b ON a.run_day = b.run_day AND a.cid < b.cid
LEFT JOIN (
    SELECT run_day, x.cid AS one, y.cid AS other, count(*) AS common
    FROM members x JOIN members y USING (run_day, uid) GROUP BY ALL
) c ON c.run_day = a.run_day AND one = a.cid AND other = b.cid
