-- Byte counts reach 23 digits, so uploads are summed exactly (whole bytes as integers, fractions apart) and rounded once.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY UpTx DESC, IdSubscriber) AS INTEGER) AS rank, IdSubscriber, UpTx, DownTx, Traffic
  FROM (SELECT IdSubscriber, CAST(sum(CAST(floor(UpTx) AS HUGEINT)) AS DOUBLE) + sum(UpTx - floor(UpTx)) AS UpTx,
               fsum(DownTx) AS DownTx, fsum(Traffic) AS Traffic FROM kept GROUP BY 1))
WHERE rank <= 100
