SELECT t.threshold, count(f.IdSubscriber) AS flagged_groups, count(DISTINCT f.IdSubscriber) AS flagged_subscribers,
       coalesce(sum(f.Traffic), 0) AS flagged_traffic
FROM (VALUES (0.5::DOUBLE), (0.75), (0.9), (0.924), (0.95), (1.0), (1.5), (2.0)) t(threshold)
LEFT JOIN flagged f ON f.up_down_ratio > t.threshold
GROUP BY t.threshold
