WITH @rates@
SELECT month, currency, fx_rate FROM rates
