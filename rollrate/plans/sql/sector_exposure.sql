WITH @panel@, @rates@, @exposure@, @sectors@
SELECT coalesce(g.sector_group, 'Other') AS sector_group, sum(r.principal_fcy) AS principal_fcy
FROM reporting r LEFT JOIN sector_groups g ON g.sector IS NOT DISTINCT FROM r.sector
WHERE r.month = (SELECT tn FROM bounds)
GROUP BY 1
