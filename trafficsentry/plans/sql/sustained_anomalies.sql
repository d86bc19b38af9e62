SELECT s.IdSubscriber AS Id, d.UID, d.Type, d.IdPlan, d.TurnOn, s.Hacked, s.Traffic
FROM scored_rows s JOIN directory d ON s.IdSubscriber = d.IdSubscriber WHERE s.streak >= 2
