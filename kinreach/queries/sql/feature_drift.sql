WITH sides AS (
    SELECT cid, log_day, profile, true AS baseline
    FROM stored_rows JOIN current_tables USING (cid, run_day), (SELECT DISTINCT log_day FROM users) WHERE label = 0
    UNION ALL
    SELECT cid, log_day, profile, false FROM current_tables, profiled_users
), counts AS (
    SELECT cid, log_day, feature, count(*) FILTER (baseline) AS old_rows, count(*) FILTER (NOT baseline) AS new_rows
    FROM sides, feature_order GROUP BY cid, log_day, feature, profile[block]
), shares AS (
    SELECT *, (old_rows + 1) / (sum(old_rows) OVER one_feature + count(*) OVER one_feature) AS a,
              (new_rows + 1) / (sum(new_rows) OVER one_feature + count(*) OVER one_feature) AS b
    FROM counts WINDOW one_feature AS (PARTITION BY cid, log_day, feature)
)
SELECT cid, log_day, feature, count(*)::INT AS categories, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY ALL
