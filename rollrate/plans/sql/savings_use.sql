WITH @panel@, @states@, @adjacent@
SELECT loan_id, month,
       CASE WHEN NOT has_prev THEN 'New loan'
            WHEN collateral = 0 OR collateral >= prev_collateral THEN 'Did not change status using savings'
            WHEN prev_principal > 0 AND bucket = 1 THEN 'Repaid using savings'
            WHEN bucket < prev_bucket THEN 'Improved status using savings'
            ELSE 'Did not change status using savings' END AS savings_use,
       CASE WHEN NOT has_next THEN 'Not existing'
            WHEN collateral = 0 OR next_collateral >= collateral THEN 'Did not change status using savings'
            WHEN principal > 0 AND next_bucket = 1 THEN 'Repaid using savings'
            WHEN next_bucket < bucket THEN 'Improved status using savings'
            ELSE 'Did not change status using savings' END AS next_savings_use
FROM adjacent
