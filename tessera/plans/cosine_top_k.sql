-- Brute-force cosine similarity of every employee with every course; best 10 per employee.
WITH ev AS MATERIALIZED (SELECT * FROM employees WHERE embedding IS NOT NULL),
cv AS MATERIALIZED (SELECT * FROM courses WHERE embedding IS NOT NULL),
s AS (
  SELECT e.employee_id, c.course_id, c.title,
    CASE WHEN list_inner_product(e.embedding, e.embedding) = 0 OR list_inner_product(c.embedding, c.embedding) = 0 THEN 0.0
         ELSE list_inner_product(e.embedding, c.embedding)
              / (sqrt(list_inner_product(e.embedding, e.embedding)) * sqrt(list_inner_product(c.embedding, c.embedding))) END AS similarity
  FROM ev e, cv c
  WHERE e.embedding IS NOT NULL AND c.embedding IS NOT NULL AND len(e.embedding) = len(c.embedding)
)
SELECT employee_id, CAST(rank AS INTEGER) AS rank, course_id, title, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY round(similarity, 10) DESC, course_id) AS rank FROM s
) WHERE rank <= 10
