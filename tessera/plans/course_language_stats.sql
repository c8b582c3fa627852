-- Per course language: count, rounded mean hours, hour and level ranges.
SELECT language, count(*) AS courses, round(avg(hours), 2) AS mean_hours, min(hours) AS min_hours,
       max(hours) AS max_hours, CAST(min(level_min) AS INTEGER) AS min_level, CAST(max(level_max) AS INTEGER) AS max_level
FROM courses GROUP BY language
