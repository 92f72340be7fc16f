WITH @panel@
SELECT loan_id, month,
       CASE WHEN restructured THEN 'Restructured' WHEN refinanced THEN 'Refinanced'
            ELSE 'Not restructured / refinanced' END AS reported_status
FROM panel
