WITH @panel@, @states@, @adjacent@
SELECT loan_id, month,
       CASE WHEN has_prev AND bucket IN (2, 3) AND prev_bucket IN (2, 3) AND principal = prev_principal
                 AND principal > 1 THEN 3 ELSE bucket END AS bucket,
       CASE WHEN has_next AND bucket IN (2, 3) AND next_bucket IN (2, 3) AND principal = next_principal
                 AND next_principal > 1 THEN 3 ELSE next_bucket END AS next_bucket
FROM adjacent
