WITH @panel@, @states@, @pairs@,
cells AS (SELECT from_state, to_state, n, sum(n) OVER (PARTITION BY from_state) AS m FROM matrix)
SELECT from_state, to_state, n / m AS p,
       greatest(0.0, n / m - 1.959964 * sqrt((n / m) * (1 - n / m) / m)) AS lower,
       least(1.0, n / m + 1.959964 * sqrt((n / m) * (1 - n / m) / m)) AS upper
FROM cells WHERE m > 0
