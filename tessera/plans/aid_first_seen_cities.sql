-- Distinct cities in order of first appearance.
WITH f AS (
  SELECT city, arg_min(published_at, (published_at, message_id)) AS first_published_at,
         arg_min(message_id, (published_at, message_id)) AS first_message_id
  FROM aid_messages WHERE city IS NOT NULL GROUP BY city
)
SELECT city, row_number() OVER (ORDER BY first_published_at, first_message_id) AS position,
       first_published_at, first_message_id
FROM f
