-- Flag 1 when field 9189 is strictly below its 0.8 quantile (linear interpolation).
WITH cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0 AND field_id = 9189
), best AS (
    SELECT eid, field_id, v, row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
), vals AS (
    SELECT eid, field_id, CASE WHEN isnan(TRY_CAST(v AS DOUBLE)) OR isinf(TRY_CAST(v AS DOUBLE)) THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS x
    FROM best WHERE rn = 1
),
people AS (SELECT DISTINCT eid FROM field_values),
q AS (SELECT quantile_cont(x, 0.8) AS cutoff FROM vals WHERE x IS NOT NULL)
SELECT p.eid, v.x AS value, q.cutoff, CASE WHEN v.x < q.cutoff THEN 1 ELSE 0 END AS flag
FROM people p LEFT JOIN vals v ON v.eid = p.eid CROSS JOIN q
