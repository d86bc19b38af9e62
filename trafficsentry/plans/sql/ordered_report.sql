SELECT row_number() OVER (ORDER BY Id, hour, IdSession, IdPSX, UID, Type, IdPlan NULLS FIRST, TurnOn NULLS FIRST) AS seq,
       Id, hour, IdSession, IdPSX, UID, Type, IdPlan, TurnOn, Hacked, Traffic
FROM report_groups
