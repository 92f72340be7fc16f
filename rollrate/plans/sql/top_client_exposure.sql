WITH @panel@, @rates@, @exposure@,
per_client AS (
    SELECT client_id, sum(total_exposure_lcy) AS exposure, count(*) AS loans
    FROM exposure WHERE month = (SELECT tn FROM bounds)
    GROUP BY 1 HAVING sum(total_exposure_lcy) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY exposure DESC, client_id) AS INTEGER) AS rank, client_id, exposure, loans
FROM per_client
QUALIFY row_number() OVER (ORDER BY exposure DESC, client_id) <= 20
