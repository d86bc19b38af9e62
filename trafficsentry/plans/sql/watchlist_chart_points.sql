SELECT IdSubscriber, hour, IdSession, IdPSX, metric, bytes, Hacked_long AS anomaly FROM (
  SELECT * FROM scored_rows SEMI JOIN watch USING (IdSubscriber))
UNPIVOT (bytes FOR metric IN (Traffic, UpTx, DownTx))
