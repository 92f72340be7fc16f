sector_totals AS (
    SELECT sector, coalesce(sum(principal_fcy), 0.0) AS total
    FROM reporting WHERE month = (SELECT tn FROM bounds) AND sector IS NOT NULL GROUP BY 1
),
sector_groups AS (
    SELECT sector, CASE WHEN rk <= 4 THEN sector ELSE 'Other' END AS sector_group, total_fcy
    FROM (
        SELECT s.sector, coalesce(t.total, 0.0) AS total_fcy,
               CASE WHEN s.sector IS NOT NULL
                    THEN rank() OVER (PARTITION BY s.sector IS NULL ORDER BY coalesce(t.total, 0.0) DESC) END AS rk
        FROM (SELECT DISTINCT sector FROM panel) s LEFT JOIN sector_totals t USING (sector)
    )
)
