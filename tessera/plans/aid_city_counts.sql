-- Non-null count, distinct count and greatest value of the message city.
SELECT count(city) AS non_null, count(DISTINCT city) AS distinct_values, max(city) AS max_value FROM aid_messages
