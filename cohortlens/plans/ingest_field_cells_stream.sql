-- The cell table the stream converges to: per key the latest line (ties: greater trimmed value), first and last delivery, line count.
WITH t AS (SELECT *, NULLIF(trim(value), '') AS v FROM field_values),
r AS (
    SELECT *, row_number() OVER (PARTITION BY eid, field_id, instance, array_index ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn,
           min(delivered_at) OVER (PARTITION BY eid, field_id, instance, array_index) AS first_delivered_at,
           max(delivered_at) OVER (PARTITION BY eid, field_id, instance, array_index) AS last_delivered_at,
           count(*) OVER (PARTITION BY eid, field_id, instance, array_index) AS line_count
    FROM t
)
SELECT eid, field_id, instance, array_index, v AS value, first_delivered_at, last_delivered_at, line_count FROM r WHERE rn = 1
