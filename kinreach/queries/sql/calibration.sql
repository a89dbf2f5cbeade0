SELECT cid, band, count(*) AS cases, count(first_day) AS converted, avg(1 - p0) AS predicted,
       converted / cases AS observed, observed / nullif(any_value(overall), 0) AS lift
FROM (
    SELECT *, least(floor(rounded::DECIMAL(10, 9) * 10), 9)::INT AS band,
           avg((first_day IS NOT NULL)::INT) OVER (PARTITION BY cid) AS overall
    FROM scores
)
GROUP BY cid, band
