WITH stays AS {{stays_with_increment}}
FROM {{trends_of_stays}}
