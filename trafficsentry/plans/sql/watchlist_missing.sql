SELECT IdSubscriber FROM watch ANTI JOIN hourly USING (IdSubscriber)
