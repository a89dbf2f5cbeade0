-- Definitions that every statement in this folder can use. DuckDB evaluates only those that a statement needs.
WITH
-- Bids ---------------------------------------------------------------------------------------------------------------
all_bids AS (
    SELECT *, hour(bid_time) AS bid_hour, log_day + to_hours(log_hour) AS folder_time
    FROM (
        SELECT *,
               CASE WHEN strftime(try_strptime(time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = time AND time > '0001'
                    THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS bid_time
        FROM bid_log
    )
),
web_bids AS (SELECT * FROM all_bids WHERE NOT app AND bid_time IS NOT NULL AND aguserid <> ''),
training_bids AS (
    SELECT * FROM all_bids
    WHERE NOT app AND bid_time IS NOT NULL
      AND aguserid IS NOT NULL AND site IS NOT NULL AND ip IS NOT NULL AND browser IS NOT NULL
),
agents AS (
    SELECT ua,
           coalesce(arg_min(family, rule_no) FILTER (kind = 'agent'), 'unknown') AS uafamily,
           coalesce(arg_min(family, rule_no) FILTER (kind = 'os'), 'unknown') AS osfamily,
           any_value(bids) AS bids
    FROM (SELECT ua, count(*) AS bids FROM bid_log GROUP BY ua) LEFT JOIN ua_rules ON contains(ua, token)
    GROUP BY ua
),
agent_dictionary AS (
    SELECT uafamily, (row_number() OVER (ORDER BY sum(bids) DESC, uafamily) - 1)::INT AS numua, sum(bids)::BIGINT AS bids
    FROM agents GROUP BY uafamily
),

-- Text inputs --------------------------------------------------------------------------------------------------------
tab_lines AS NOT MATERIALIZED (
    SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR field IN string_split(rtrim(line, chr(9)), chr(9))] AS fields
    FROM (SELECT 'idmap' AS log, * FROM idmap_lines UNION ALL BY NAME SELECT 'match' AS log, * FROM match_lines)
),
pairs AS (
    SELECT DISTINCT log_day, fields[1] AS agsid, fields[2] AS aguserid FROM tab_lines WHERE log = 'idmap' AND len(fields) >= 2
),
conversion_rows AS (
    SELECT cid, log_day, log_hour, fields[1] AS line_cid, fields[7] AS agsid, fields[12] AS evid, fields[24] AS channel,
           fields[25] AS device, strftime(log_day + to_hours(log_hour), '%Y-%m-%d %H') AS folder_hour
    FROM tab_lines WHERE log = 'match' AND len(fields) >= 25
),
converter_rows AS (
    SELECT cid, agsid, count(*) AS conversions, min(log_day) AS first_day FROM conversion_rows GROUP BY ALL
),
tag_entries AS (
    SELECT cid, run_day, fields[1] AS uid, fields[2] AS tag,
           concat('-1', chr(9), chr(9), fields[1], chr(9), fields[2], '|~|2024-03-02 06:30:00') AS message
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM tag_lines) WHERE len(fields) = 2
),
tag_files AS (SELECT DISTINCT cid, run_day FROM tag_lines),
members AS (SELECT DISTINCT cid, run_day, uid FROM tag_entries WHERE uid <> ''),
latest_members AS (
    SELECT cid, uid AS agsid FROM members WHERE run_day = (SELECT max(run_day) FROM tag_files WHERE cid = members.cid)
),

-- Features, for each way of giving bids to an owner ------------------------------------------------------------------
user_bids AS (SELECT * FROM web_bids JOIN pairs USING (log_day, aguserid)),
owned_bids AS (
    SELECT 'scoring' AS basis, log_day, agsid, bid_hour, site, ip, ua FROM user_bids
    UNION ALL
    SELECT 'training', log_day, agsid, bid_hour, site, ip, ua FROM training_bids JOIN pairs USING (log_day, aguserid)
    UNION ALL
    SELECT 'month', month, agsid, bid_hour, site, ip, ua
    FROM (SELECT *, date_trunc('month', log_day)::DATE AS month FROM web_bids)
    JOIN (SELECT DISTINCT date_trunc('month', log_day)::DATE AS month, agsid, aguserid FROM pairs) USING (month, aguserid)
),
all_features AS (
    SELECT basis, log_day, agsid,
           count(DISTINCT bid_hour) AS hourcount,
           count(DISTINCT [site]) AS sitecount,
           count(*) AS bidcount,
           count(DISTINCT [ip]) AS ipcount,
           count(DISTINCT [ua]) AS uacount,
           (CASE WHEN sitecount <= 5 THEN sitecount WHEN sitecount <= 13 THEN 6 ELSE 0 END)::DOUBLE AS sitenum,
           (CASE WHEN bidcount <= 3 THEN bidcount WHEN bidcount <= 8 THEN 4 ELSE 0 END)::DOUBLE AS bidnum,
           (CASE WHEN ipcount <= 6 THEN ipcount ELSE 0 END)::DOUBLE AS ipnum,
           (CASE WHEN hourcount <= 14 THEN hourcount WHEN hourcount <= 19 THEN 15 ELSE 16 END)::DOUBLE AS hournum,
           (CASE WHEN uacount <= 4 THEN uacount WHEN uacount <= 7 THEN 5 WHEN uacount >= 9 THEN 6 END)::DOUBLE AS uanum,
           len([1 FOR bound IN [2, 5, 9, 12, 50] IF bidcount > bound * hourcount])::INT AS bidhourrate,
           (10 * sitecount >= 9 * hourcount)::INT + (10 * sitecount > 12 * hourcount)::INT
               + (sitecount > 2 * hourcount)::INT AS sitehourrate,
           len([1 FOR bound IN [12, 36] IF bidcount > bound * ipcount])::INT AS bidiprate,
           len([1 FOR bound IN [1, 2, 3, 4, 7] IF sitecount > bound * ipcount])::INT AS siteiprate
    FROM owned_bids GROUP BY basis, log_day, agsid
),
users AS (SELECT * EXCLUDE (basis) FROM all_features WHERE basis = 'scoring'),
training_users AS (SELECT * EXCLUDE (basis) FROM all_features WHERE basis = 'training'),
user_sites AS (SELECT DISTINCT agsid, site FROM user_bids WHERE agsid <> '' AND site <> ''),

-- Naive Bayes models of the stored training tables, and of all but one of a campaign's tables -------------------------
feature_order AS (
    SELECT unnest(['bidnum', 'hourcount', 'sitenum', 'bidhourrate', 'sitehourrate']) AS feature, unnest([1, 2, 3, 4, 5]) AS block
),
stored_rows AS (
    SELECT *, [bidnum, hourcount, sitenum, bidhourrate, sitehourrate]::INT[] AS profile FROM training_rows
),
profiled_users AS (SELECT *, [bidnum, hourcount, sitenum, bidhourrate, sitehourrate]::INT[] AS profile FROM users),
stored_tables AS (
    SELECT cid, run_day, count(DISTINCT label) = 2 AS trainable, lead(run_day) OVER (PARTITION BY cid ORDER BY run_day) AS test_day
    FROM training_rows GROUP BY cid, run_day
),
current_tables AS (SELECT cid, max(run_day) AS run_day FROM stored_tables WHERE trainable GROUP BY cid),
fitting_rows AS (
    SELECT 'stored' AS kind, cid, run_day, profile, label FROM stored_rows
    UNION ALL
    SELECT 'held out', cid, held.run_day, profile, label
    FROM stored_tables held JOIN stored_rows USING (cid) WHERE held.run_day <> stored_rows.run_day
    UNION ALL
    SELECT 'backfill', campaigns.cid, log_day, [bidnum, hourcount, sitenum, bidhourrate, sitehourrate]::INT[],
           (EXISTS (FROM converter_rows c WHERE c.cid = campaigns.cid AND c.agsid = u.agsid AND first_day <= log_day))::INT
    FROM campaigns, training_users u
),
encoders AS (
    SELECT kind, cid, run_day, feature, block, profile[block] AS value, count(*) AS row_count, sum(label) AS positives,
           (row_number() OVER (one_feature ORDER BY count(*) DESC, profile[block]::TEXT) - 1)::INT AS idx,
           idx = count(*) OVER one_feature - 1 AS dropped
    FROM fitting_rows, feature_order
    GROUP BY kind, cid, run_day, feature, block, profile[block]
    WINDOW one_feature AS (PARTITION BY kind, cid, run_day, feature)
),
priors AS (
    SELECT kind, cid, run_day, smoothing, label, count(*) AS label_rows,
           (count(*) + smoothing) / (sum(count(*)) OVER one_model + 2 * smoothing) AS prior
    FROM fitting_rows, (SELECT unnest([0.1, 1, 10, 100])::DOUBLE AS smoothing)
    WHERE smoothing = 1 OR kind = 'held out'
    GROUP BY kind, cid, run_day, smoothing, label
    WINDOW one_model AS (PARTITION BY kind, cid, run_day, smoothing)
    QUALIFY count(*) OVER one_model = 2
),
thetas AS (
    SELECT *, (if(label = 1, positives, row_count - positives) + smoothing) / (label_rows + 2 * smoothing) AS theta
    FROM encoders JOIN priors USING (kind, cid, run_day)
),

-- p0 of every profile that a model is applied to; profiles with an unseen value are absent ---------------------------
applications AS (
    SELECT 'stored' AS kind, cid, run_day, profile, 'none' AS left_out FROM current_tables, profiled_users
    UNION
    SELECT 'stored', t.cid, t.run_day, profile, left_out
    FROM stored_tables t JOIN stored_rows r ON r.cid = t.cid AND r.run_day = t.test_day,
         (SELECT feature AS left_out FROM feature_order UNION SELECT 'none')
    UNION
    SELECT 'held out', cid, run_day, profile, 'none' FROM stored_rows
    UNION
    SELECT 'backfill', cid, log_day, profile, 'none' FROM campaigns, profiled_users
),
likelihoods AS (
    SELECT kind, cid, run_day, smoothing, left_out, profile, label,
           prior * product(CASE WHEN dropped OR feature = left_out THEN 1
                                WHEN profile[block] = value THEN theta ELSE 1 - theta END) AS likelihood
    FROM applications JOIN thetas USING (kind, cid, run_day)
    GROUP BY kind, cid, run_day, smoothing, left_out, profile, label, prior
    HAVING count(*) FILTER (profile[block] = value) = 5
),
profile_scores AS (
    SELECT kind, cid, run_day, smoothing, left_out, profile,
           sum(likelihood) FILTER (label = 0) / sum(likelihood) AS p0,
           sum(likelihood) FILTER (label = 1) / sum(likelihood) AS p1
    FROM likelihoods GROUP BY ALL
),
scores AS (
    SELECT cid, log_day, agsid, bidcount, p0, round(p0, 9) AS rounded, first_day
    FROM profile_scores JOIN current_tables USING (cid, run_day) JOIN profiled_users USING (profile)
    LEFT JOIN converter_rows USING (cid, agsid)
    WHERE kind = 'stored' AND left_out = 'none'
),
next_run_scores AS (
    SELECT t.cid, t.run_day, t.test_day, variant.left_out, label, round(p0, 9) AS rounded, count(*) AS test_rows,
           sum(-ln(if(label = 0, p0, p1))) AS loss
    FROM stored_tables t
    JOIN stored_rows r ON t.trainable AND r.cid = t.cid AND r.run_day = t.test_day
    JOIN (SELECT feature AS left_out FROM feature_order UNION SELECT 'none') variant ON true
    LEFT JOIN profile_scores s ON kind = 'stored' AND s.cid = t.cid AND s.run_day = t.run_day
                              AND s.profile = r.profile AND s.left_out = variant.left_out
    GROUP BY ALL
),
next_run_quality AS (
    SELECT cid, run_day, test_day, left_out,
           coalesce(sum(test_rows) FILTER (label = 1 AND rounded IS NOT NULL), 0)::BIGINT AS positives,
           coalesce(sum(test_rows) FILTER (label = 0 AND rounded IS NOT NULL), 0)::BIGINT AS negatives,
           coalesce(sum(test_rows) FILTER (rounded IS NULL), 0)::BIGINT AS skipped,
           any_value(auc) AS auc,
           sum(loss) / sum(test_rows) FILTER (rounded IS NOT NULL) AS log_loss
    FROM next_run_scores LEFT JOIN (
        SELECT cid, run_day, left_out,
               sum(p.test_rows * n.test_rows * (1 + sign(n.rounded - p.rounded)) / 2) / sum(p.test_rows * n.test_rows) AS auc
        FROM next_run_scores p JOIN next_run_scores n USING (cid, run_day, left_out)
        WHERE p.label = 1 AND n.label = 0 AND p.rounded IS NOT NULL AND n.rounded IS NOT NULL
        GROUP BY ALL
    ) USING (cid, run_day, left_out)
    GROUP BY cid, run_day, test_day, left_out
)
