WITH members AS (
  SELECT DISTINCT l.IdSubscriber, a.IdPlan FROM links l JOIN acc a USING (UID) WHERE l.IdSubscriber IS NOT NULL AND a.IdPlan IS NOT NULL),
ranked AS (
  SELECT m.IdPlan, f.*, count(*) OVER (PARTITION BY m.IdPlan) AS peers,
         rank() OVER (PARTITION BY m.IdPlan ORDER BY f.up_down_ratio DESC) - 1 AS higher
  FROM flagged f JOIN members m USING (IdSubscriber))
SELECT IdPlan, IdSession, IdSubscriber, hour, IdPSX, up_down_ratio, peers, higher, higher / peers AS share_higher FROM ranked WHERE Hacked
