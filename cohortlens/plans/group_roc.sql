-- ROC points and exact AUC per (model, attribute, group) of the scored cohort.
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
long AS (
    SELECT eid, model, 'sex' AS attribute, pa_sex AS grp, label, score FROM s
    UNION ALL SELECT eid, model, 'age', pa_age, label, score FROM s
    UNION ALL SELECT eid, model, 'bmi', pa_bmi, label, score FROM s
), tot AS (
    SELECT model, attribute, grp, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
    FROM long GROUP BY model, attribute, grp
), d AS (
    SELECT model, attribute, grp, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM long GROUP BY model, attribute, grp, score
), c AS (
    SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn
    FROM d WINDOW w AS (PARTITION BY model, attribute, grp ORDER BY score DESC)
), auc AS (
    SELECT c.model, c.attribute, c.grp,
           CASE WHEN max(t.P) > 0 AND max(t.N) > 0 THEN sum(c.neg * ((c.cp - c.pos) + c.pos / 2.0)) / (max(t.P)::DOUBLE * max(t.N)) END AS auc
    FROM c JOIN tot t USING (model, attribute, grp) GROUP BY c.model, c.attribute, c.grp
)
SELECT q.model, q.attribute, q.grp, q.threshold,
       CASE WHEN t.P > 0 AND t.N > 0 THEN q.cn::DOUBLE / t.N END AS fpr,
       CASE WHEN t.P > 0 AND t.N > 0 THEN q.cp::DOUBLE / t.P END AS tpr, a.auc
FROM (SELECT model, attribute, grp, score AS threshold, cp, cn FROM c
      UNION ALL SELECT model, attribute, grp, NULL, 0, 0 FROM tot) q
JOIN tot t USING (model, attribute, grp) JOIN auc a USING (model, attribute, grp)
