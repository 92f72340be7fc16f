WITH @panel@, @states@
SELECT loan_id, month, raw_bucket AS bucket,
       ['00 Repaid', '02 No arrears', '01 Moratorium or Grace Period', '03 PAR 1-30', '04 PAR 31-60',
        '05 PAR 61-90', '06 PAR 91-120', '07 PAR 121-150', '08 PAR 151-180', '09 PAR 181-210', '10 PAR 211-240',
        '11 PAR 241-270', '12 PAR 271-300', '13 PAR 301-330', '14 PAR 331-360', '15 PAR > 360'][raw_bucket] AS label
FROM raw_states
