FROM {{gold_readmission_rates}}
