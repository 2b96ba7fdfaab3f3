SELECT * EXCLUDE (tp, fp, fn, tn) FROM {{weekly_quality}}
