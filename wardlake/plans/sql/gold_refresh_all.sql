WITH stays AS {{stays_with_increment}}
FROM {{gold_report_of_stays}}
