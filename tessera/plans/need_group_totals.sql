-- Per necessity: urgency sum, auto-generated count and their total.
SELECT necessity, coalesce(sum(urgency), 0)::BIGINT AS urgency_sum,
       count(*) FILTER (WHERE is_auto_generated)::BIGINT AS auto_sum,
       (coalesce(sum(urgency), 0) + count(*) FILTER (WHERE is_auto_generated))::BIGINT AS total
FROM aid_messages GROUP BY necessity
