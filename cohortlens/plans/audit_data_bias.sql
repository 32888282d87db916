-- Label bias per attribute over distinct (eid, label, flags) rows of the scored cohort.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), scores AS (
    SELECT eid, model, CAST(outcome AS INTEGER) AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL
), cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0 AND field_id IN (9001, 9034, 9210)
), bestcell AS (
    SELECT eid, field_id, TRY_CAST(v AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
), vals AS (
    SELECT eid, max(CASE WHEN field_id = 9001 THEN x END) AS sex_x, max(CASE WHEN field_id = 9034 THEN x END) AS yob_x,
           max(CASE WHEN field_id = 9210 THEN x END) AS bmi_x
    FROM bestcell WHERE rn = 1 GROUP BY eid
), s AS (
    SELECT c.eid, c.model, c.label, c.score,
           CASE WHEN v.sex_x = 1 THEN 1 ELSE 0 END AS pa_sex,
           CASE WHEN 2006 - v.yob_x < 65 THEN 1 ELSE 0 END AS pa_age,
           CASE WHEN v.bmi_x < 30 THEN 1 ELSE 0 END AS pa_bmi
    FROM scores c LEFT JOIN vals v ON c.eid = v.eid
),
d AS (SELECT DISTINCT eid, label, pa_sex, pa_age, pa_bmi FROM s),
long AS (
    SELECT 'sex' AS attribute, pa_sex AS grp, label FROM d
    UNION ALL SELECT 'age', pa_age, label FROM d
    UNION ALL SELECT 'bmi', pa_bmi, label FROM d
)
SELECT attribute, count(*) AS n_rows,
       100.0 * count(*) FILTER (WHERE grp = 1) / count(*) AS pct_privileged,
       avg(CASE WHEN grp = 0 THEN label END) AS base_rate_u,
       avg(CASE WHEN grp = 1 THEN label END) AS base_rate_p,
       CASE WHEN avg(CASE WHEN grp = 1 THEN label END) <> 0
            THEN avg(CASE WHEN grp = 0 THEN label END) / avg(CASE WHEN grp = 1 THEN label END) END AS disparate_impact,
       100.0 * count(*) FILTER (WHERE grp = 0 AND label = 0) / count(*) AS pct_u_neg,
       100.0 * count(*) FILTER (WHERE grp = 0 AND label = 1) / count(*) AS pct_u_pos,
       100.0 * count(*) FILTER (WHERE grp = 1 AND label = 0) / count(*) AS pct_p_neg,
       100.0 * count(*) FILTER (WHERE grp = 1 AND label = 1) / count(*) AS pct_p_pos
FROM long GROUP BY attribute
