WITH @panel@
SELECT DISTINCT 'month' AS dimension, strftime(last_day(month), '%Y-%m-%d') AS value FROM panel
UNION
SELECT DISTINCT 'currency', currency FROM panel WHERE currency IS NOT NULL
