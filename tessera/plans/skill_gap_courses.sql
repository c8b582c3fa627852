-- Every (employee, role) pair searches with the gap vector role - employee; best 10 courses.
WITH ev AS MATERIALIZED (SELECT * FROM employees WHERE embedding IS NOT NULL),
cv AS MATERIALIZED (SELECT * FROM courses WHERE embedding IS NOT NULL),
g AS (
  SELECT e.employee_id, r.role_name,
         list_transform(range(1, len(r.embedding) + 1), lambda i: r.embedding[i] - e.embedding[i]) AS gap
  FROM ev e, roles r
  WHERE e.embedding IS NOT NULL AND len(e.embedding) = len(r.embedding)
), s AS (
  SELECT g.employee_id, g.role_name, c.course_id,
    CASE WHEN list_inner_product(g.gap, g.gap) = 0 OR list_inner_product(c.embedding, c.embedding) = 0 THEN 0.0
         ELSE list_inner_product(g.gap, c.embedding)
              / (sqrt(list_inner_product(g.gap, g.gap)) * sqrt(list_inner_product(c.embedding, c.embedding))) END AS similarity
  FROM g, cv c
  WHERE c.embedding IS NOT NULL AND len(c.embedding) = len(g.gap)
)
SELECT employee_id, role_name, CAST(rank AS INTEGER) AS rank, course_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id, role_name ORDER BY round(similarity, 10) DESC, course_id) AS rank FROM s
) WHERE rank <= 10
