WITH stays AS {{stays}}
FROM {{outcomes_of_stays}}
