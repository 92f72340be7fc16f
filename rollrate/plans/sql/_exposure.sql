exposure AS (
    SELECT p.*, r.fx_rate,
           p.principal + p.accrued_interest + p.accrued_penalty - p.collateral AS total_exposure,
           p.principal - p.collateral AS net_principal,
           p.principal * r.fx_rate AS principal_lcy,
           p.accrued_interest * r.fx_rate AS interest_lcy,
           (p.principal + p.accrued_interest + p.accrued_penalty - p.collateral) * r.fx_rate AS total_exposure_lcy,
           (p.principal - p.collateral) * r.fx_rate AS net_principal_lcy
    FROM panel p LEFT JOIN rates r ON r.month = p.month AND r.currency = p.currency
),
reporting AS (
    SELECT e.*, u.fx_rate AS fcy_rate,
           CASE WHEN u.fx_rate <> 0 THEN e.principal_lcy / u.fx_rate END AS principal_fcy,
           CASE WHEN u.fx_rate <> 0 THEN e.interest_lcy / u.fx_rate END AS interest_fcy
    FROM exposure e LEFT JOIN rates u ON u.month = e.month AND u.currency = 'USD'
)
