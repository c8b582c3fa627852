-- Courses whose title matches the LIKE pattern 'Datos:%'.
SELECT course_id, title FROM courses WHERE title LIKE 'Datos:%'
