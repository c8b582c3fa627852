-- Courses at positions 10 to 19 in course_id order.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY course_id) - 1 AS index, course_id, title FROM courses
) WHERE index >= 10 AND index < 20
