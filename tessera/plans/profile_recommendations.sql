-- Level-suitable courses by cosine similarity, top 200, then the language filter, first 10.
WITH ev AS MATERIALIZED (SELECT * FROM employees WHERE embedding IS NOT NULL),
cv AS MATERIALIZED (SELECT * FROM courses WHERE embedding IS NOT NULL),
s AS (
  SELECT e.employee_id, c.course_id, c.title, c.course_langs, e.employee_langs,
    CASE WHEN list_inner_product(e.embedding, e.embedding) = 0 OR list_inner_product(c.embedding, c.embedding) = 0 THEN 0.0
         ELSE list_inner_product(e.embedding, c.embedding)
              / (sqrt(list_inner_product(e.embedding, e.embedding)) * sqrt(list_inner_product(c.embedding, c.embedding))) END AS similarity
  FROM ev e, cv c
  WHERE e.embedding IS NOT NULL AND c.embedding IS NOT NULL AND len(e.embedding) = len(c.embedding)
    AND e.experience_level >= c.level_min AND e.experience_level <= c.level_max
), top AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY round(similarity, 10) DESC, course_id) AS r FROM s
  QUALIFY r <= 200
), kept AS (
  SELECT * FROM top
  WHERE coalesce(len(employee_langs), 0) = 0 OR coalesce(list_has_any(course_langs, employee_langs), false)
)
SELECT employee_id, CAST(row_number() OVER (PARTITION BY employee_id ORDER BY r) AS INTEGER) AS rank,
       course_id, title, round(similarity, 4) AS similarity
FROM kept QUALIFY rank <= 10
