-- Languages with more than 200 courses and an unrounded mean above 12 hours.
SELECT language, count(*) AS courses, avg(hours) AS mean_hours
FROM courses GROUP BY language HAVING count(*) > 200 AND avg(hours) > 12.0
