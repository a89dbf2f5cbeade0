SELECT cid, run_day, positives, negatives, len([1 FOR n IN categories IF n = 1])::INT AS constant_features,
       (list_sum(categories) - 5)::INT AS width, profiles, labelled_profiles - profiles AS mixed_profiles,
       positives > 0 AND negatives > 0 AS trainable
FROM (
    SELECT cid, run_day, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           [count(DISTINCT hourcount), count(DISTINCT sitenum), count(DISTINCT bidnum),
            count(DISTINCT bidhourrate), count(DISTINCT sitehourrate)] AS categories,
           count(DISTINCT profile) AS profiles, count(DISTINCT (profile, label)) AS labelled_profiles
    FROM stored_rows GROUP BY cid, run_day
)
