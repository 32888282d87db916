-- Continuous dictionary fields with missing values filled by the exact median.
WITH cont AS (SELECT field_id FROM field_dictionary WHERE value_type = 'Continuous'),
cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0 AND field_id IN (SELECT field_id FROM field_dictionary WHERE value_type = 'Continuous')
), best AS (
    SELECT eid, field_id, v, row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
), vals AS (
    SELECT eid, field_id, CASE WHEN isnan(TRY_CAST(v AS DOUBLE)) OR isinf(TRY_CAST(v AS DOUBLE)) THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS x
    FROM best WHERE rn = 1
),
med AS (SELECT field_id, median(x) AS m FROM vals GROUP BY field_id),
people AS (SELECT DISTINCT eid FROM field_values),
imp AS (
    SELECT p.eid, c.field_id, coalesce(v.x, med.m) AS value, v.x IS NULL AS was_null
    FROM people p CROSS JOIN cont c LEFT JOIN vals v ON v.eid = p.eid AND v.field_id = c.field_id
    LEFT JOIN med ON med.field_id = c.field_id
)
SELECT eid, field_id, value, was_null FROM imp
