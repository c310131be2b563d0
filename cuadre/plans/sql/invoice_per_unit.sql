SELECT * EXCLUDE (job) FROM ${unit_pairings} WHERE job = 'per_unit'
