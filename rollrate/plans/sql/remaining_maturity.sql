WITH @panel@
SELECT loan_id, month,
       CASE WHEN matures_on IS NOT NULL THEN greatest(date_diff('day', month, matures_on) / 365.0, 0.0) END AS remaining_years
FROM panel
