SELECT l.IdSubscriber, l.UID, a.IdPlan FROM links l LEFT JOIN acc a ON l.UID = a.UID
