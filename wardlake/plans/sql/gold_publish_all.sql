WITH stays AS {{stays}}
FROM {{gold_totals_of_stays}}
