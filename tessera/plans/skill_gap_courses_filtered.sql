-- Skill-gap search over-fetching 50, then language and lenient level filters, best 10.
WITH ev AS MATERIALIZED (SELECT * FROM employees WHERE embedding IS NOT NULL),
cv AS MATERIALIZED (SELECT * FROM courses WHERE embedding IS NOT NULL),
g AS (
  SELECT e.employee_id, r.role_name, e.employee_langs, e.experience_level,
         list_transform(range(1, len(r.embedding) + 1), lambda i: r.embedding[i] - e.embedding[i]) AS gap
  FROM ev e, roles r
  WHERE e.embedding IS NOT NULL AND len(e.embedding) = len(r.embedding)
), s AS (
  SELECT g.employee_id, g.role_name, g.employee_langs, g.experience_level, c.course_id, c.course_langs,
         c.level_min, c.level_max,
    CASE WHEN list_inner_product(g.gap, g.gap) = 0 OR list_inner_product(c.embedding, c.embedding) = 0 THEN 0.0
         ELSE list_inner_product(g.gap, c.embedding)
              / (sqrt(list_inner_product(g.gap, g.gap)) * sqrt(list_inner_product(c.embedding, c.embedding))) END AS similarity
  FROM g, cv c
  WHERE c.embedding IS NOT NULL AND len(c.embedding) = len(g.gap)
), top AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, role_name ORDER BY round(similarity, 10) DESC, course_id) AS r
  FROM s QUALIFY r <= 50
), kept AS (
  SELECT * FROM top
  WHERE (coalesce(len(employee_langs), 0) = 0 OR coalesce(list_has_any(course_langs, employee_langs), false))
    AND (experience_level IS NULL OR ((level_min IS NULL OR level_min - 1 <= experience_level)
                                      AND (level_max IS NULL OR experience_level <= level_max + 1)))
)
SELECT employee_id, role_name, CAST(row_number() OVER (PARTITION BY employee_id, role_name ORDER BY r) AS INTEGER) AS rank,
       course_id, similarity
FROM kept QUALIFY rank <= 10
