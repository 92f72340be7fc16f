WITH @panel@, @states@,
recorded AS (
    SELECT CAST(date_trunc('month', written_off_on) AS DATE) AS month, count(*) AS recorded,
           count(*) FILTER (WHERE loan_id NOT IN (SELECT loan_id FROM panel)) AS unmatched
    FROM wod WHERE written_off_on IS NOT NULL GROUP BY 1
),
entered AS (SELECT first_wo AS month, count(*) AS entered FROM first_wo GROUP BY 1)
SELECT month, CAST(coalesce(recorded, 0) AS BIGINT) AS recorded, CAST(coalesce(entered, 0) AS BIGINT) AS entered,
       CAST(coalesce(unmatched, 0) AS BIGINT) AS unmatched
FROM recorded FULL JOIN entered USING (month)
