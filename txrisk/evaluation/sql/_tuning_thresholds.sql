-- The default threshold and the grid of 100, as a list.
SELECT list_prepend(0.5::DOUBLE, [if(i = 99, 0.99, 0.01 + i * (0.98::DOUBLE / 99)) FOR i IN range(100)])
