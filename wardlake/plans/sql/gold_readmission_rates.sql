WITH stays AS {{stays}}
FROM {{rates_of_stays}}
