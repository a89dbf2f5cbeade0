SELECT cid, log_day, agsid, conversions, bidcount AS bids,
       bidnum AS bidnum_once,
       (CASE WHEN repeated <= 3 THEN repeated WHEN repeated <= 8 THEN 4 ELSE 0 END)::DOUBLE AS bidnum_repeated,
       bidhourrate AS bidhourrate_once,
       len([1 FOR bound IN [2, 5, 9, 12, 50] IF repeated > bound * hourcount])::INT AS bidhourrate_repeated
FROM (SELECT *, bidcount * conversions AS repeated FROM training_users JOIN converter_rows USING (agsid))
