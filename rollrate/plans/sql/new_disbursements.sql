WITH @panel@, @rates@, @exposure@
SELECT month, product, count(*) AS loans, coalesce(sum(disbursed_amount * fx_rate), 0.0) AS disbursed_lcy
FROM exposure WHERE month = CAST(date_trunc('month', disbursed_on) AS DATE)
GROUP BY 1, 2
