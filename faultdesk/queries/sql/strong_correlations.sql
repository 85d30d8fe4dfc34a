SELECT variable_a, variable_b, r FROM {{correlation_matrix}} WHERE abs(r) >= 0.15
