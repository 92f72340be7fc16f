WITH @panel@, @rates@, @exposure@
SELECT loan_id, month, fx_rate, total_exposure, net_principal, principal_lcy, interest_lcy, total_exposure_lcy,
       net_principal_lcy
FROM exposure
