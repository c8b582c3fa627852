-- Messages per non-null city.
SELECT city, count(*) AS rows FROM aid_messages WHERE city IS NOT NULL GROUP BY city
