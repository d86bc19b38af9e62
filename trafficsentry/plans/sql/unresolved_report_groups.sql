WITH st AS (
  SELECT l.IdSubscriber, bool_or(a.UID IS NOT NULL) AS has_account, bool_or(a.IdPlan IS NOT NULL) AS has_plan
  FROM links l LEFT JOIN acc a ON l.UID = a.UID
  WHERE l.IdSubscriber IS NOT NULL AND l.UID IS NOT NULL GROUP BY l.IdSubscriber)
SELECT s.IdSession, s.IdSubscriber, s.hour, s.IdPSX, s.Traffic,
       CASE WHEN st.has_account IS NULL THEN 'no_subscriber' WHEN NOT st.has_account THEN 'no_account' ELSE 'no_plan' END AS reason
FROM flagged s LEFT JOIN st ON s.IdSubscriber = st.IdSubscriber
WHERE s.Hacked AND (st.has_plan IS NULL OR NOT st.has_plan)
