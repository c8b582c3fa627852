-- Comma-separated languages as a trimmed list without blanks; missing hours are 0.
SELECT employee_id,
       list_filter(list_transform(string_split(coalesce(languages, ''), ','),
                                  lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS langs,
       coalesce(available_hours, 0)::BIGINT AS available_hours
FROM employees
