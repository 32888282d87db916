-- Latest scores joined to protected flags from baseline fields 9001 (sex), 9034 (birth year), 9210 (BMI).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), scores AS (
    SELECT eid, model, CAST(outcome AS INTEGER) AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL
), cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0 AND field_id IN (9001, 9034, 9210)
), best AS (
    SELECT eid, field_id, TRY_CAST(v AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
), vals AS (
    SELECT eid,
           max(CASE WHEN field_id = 9001 THEN x END) AS sex_x,
           max(CASE WHEN field_id = 9034 THEN x END) AS yob_x,
           max(CASE WHEN field_id = 9210 THEN x END) AS bmi_x
    FROM best WHERE rn = 1 GROUP BY eid
)
SELECT s.eid, s.model, s.label, s.score,
       CASE WHEN v.sex_x = 1 THEN 1 ELSE 0 END AS pa_sex,
       CASE WHEN 2006 - v.yob_x < 65 THEN 1 ELSE 0 END AS pa_age,
       CASE WHEN v.bmi_x < 30 THEN 1 ELSE 0 END AS pa_bmi,
       CAST(trunc(2006 - v.yob_x) AS INTEGER) AS age,
       v.bmi_x AS bmi
FROM scores s LEFT JOIN vals v ON s.eid = v.eid
