SELECT * EXCLUDE (imputed) FROM judged_balances WHERE imputed
