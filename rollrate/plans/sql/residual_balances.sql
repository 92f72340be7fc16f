WITH @panel@
SELECT month, count(*) AS rows FROM panel
WHERE principal <= 0 AND principal + accrued_interest + accrued_penalty > 0
GROUP BY 1
