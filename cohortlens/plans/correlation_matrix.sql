-- Pairwise-complete Pearson r between numeric dictionary fields and the protected flags.
WITH num AS (SELECT field_id FROM field_dictionary WHERE value_type IN ('Continuous', 'Integer')),
cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0
      AND (field_id IN (SELECT field_id FROM num) OR field_id IN (9001, 9034, 9210))
), best AS (
    SELECT eid, field_id, v, row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
), vals AS (
    SELECT eid, field_id, CASE WHEN isnan(TRY_CAST(v AS DOUBLE)) OR isinf(TRY_CAST(v AS DOUBLE)) THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS x
    FROM best WHERE rn = 1
), people AS (SELECT DISTINCT eid FROM field_values),
a AS (
    SELECT eid, max(CASE WHEN field_id = 9001 THEN x END) AS sex_x, max(CASE WHEN field_id = 9034 THEN x END) AS yob_x,
           max(CASE WHEN field_id = 9210 THEN x END) AS bmi_x
    FROM vals GROUP BY eid
), flags AS (
    SELECT p.eid, CASE WHEN a.sex_x = 1 THEN 1 ELSE 0 END AS pa_sex, CASE WHEN 2006 - a.yob_x < 65 THEN 1 ELSE 0 END AS pa_age,
           CASE WHEN a.bmi_x < 30 THEN 1 ELSE 0 END AS pa_bmi
    FROM people p LEFT JOIN a ON a.eid = p.eid
), long AS (
    SELECT eid, 'F' || field_id::VARCHAR AS var, x FROM vals WHERE x IS NOT NULL AND field_id IN (SELECT field_id FROM num)
    UNION ALL SELECT eid, 'pa_sex', pa_sex FROM flags
    UNION ALL SELECT eid, 'pa_age', pa_age FROM flags
    UNION ALL SELECT eid, 'pa_bmi', pa_bmi FROM flags
), vars AS (
    SELECT 'F' || field_id::VARCHAR AS var FROM num UNION ALL SELECT 'pa_sex' UNION ALL SELECT 'pa_age' UNION ALL SELECT 'pa_bmi'
), pairs AS (SELECT x.var AS var_a, y.var AS var_b FROM vars x JOIN vars y ON x.var < y.var),
st AS (
    SELECT l1.var AS var_a, l2.var AS var_b, count(*) AS n, var_pop(l1.x) AS va, var_pop(l2.x) AS vb, corr(l1.x, l2.x) AS r
    FROM long l1 JOIN long l2 ON l1.eid = l2.eid AND l1.var < l2.var
    GROUP BY l1.var, l2.var
)
SELECT p.var_a, p.var_b, coalesce(st.n, 0) AS n_pairs,
       CASE WHEN st.n >= 2 AND st.va > 1e-12 * abs(st.va + 1) AND st.vb > 0 THEN st.r END AS r
FROM pairs p LEFT JOIN st ON st.var_a = p.var_a AND st.var_b = p.var_b
