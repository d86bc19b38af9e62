SELECT hour, Id, UID, Type, IdPlan, TurnOn, Hacked, Traffic FROM report_groups WHERE CAST(hour AS DATE) = DATE '2024-03-10'
