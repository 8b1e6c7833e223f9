WITH stays AS {{stays}}
FROM {{trends_of_stays}}
