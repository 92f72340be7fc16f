WITH @panel@, @states@, @pairs@
SELECT from_state, to_state, n, p FROM matrix
