-- Decision score >= fitted threshold of the row's group, per (eid, model, attribute).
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
grid AS (SELECT i::INTEGER AS i, i::DOUBLE / 100.0::DOUBLE AS t FROM range(0, 100) r(i)),
sw AS (
    SELECT s.model, g.i, g.t,
           count(*) FILTER (WHERE label = 1 AND score >= t) AS tp,
           count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
           count(*) FILTER (WHERE label = 1 AND score < t) AS fn
    FROM s, grid g GROUP BY s.model, g.i, g.t
), best AS (
    SELECT model, t, CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS best_f1,
           row_number() OVER (PARTITION BY model ORDER BY
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END DESC, i) AS rk
    FROM sw
), cm AS (
    SELECT s.model, b.t AS threshold, max(b.best_f1) AS best_f1,
           (count(*) FILTER (WHERE label = 1 AND score > b.t))::DOUBLE AS tp,
           (count(*) FILTER (WHERE label = 1 AND NOT score > b.t))::DOUBLE AS fn,
           (count(*) FILTER (WHERE label = 0 AND score > b.t))::DOUBLE AS fp,
           (count(*) FILTER (WHERE label = 0 AND NOT score > b.t))::DOUBLE AS tn
    FROM s JOIN best b ON s.model = b.model AND b.rk = 1
    GROUP BY s.model, b.t
),
target AS (SELECT model, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS target_fpr FROM cm),
long AS (
    SELECT eid, model, 'sex' AS attribute, pa_sex AS grp, label, score FROM s
    UNION ALL SELECT eid, model, 'age', pa_age, label, score FROM s
    UNION ALL SELECT eid, model, 'bmi', pa_bmi, label, score FROM s
),
g AS (SELECT i::INTEGER AS i, i::DOUBLE / 999.0::DOUBLE AS t FROM range(0, 1000) r(i)),
grp_rates AS (
    SELECT l.model, l.attribute, l.grp, g.i, g.t,
           count(*) FILTER (WHERE label = 0) AS neg,
           count(*) FILTER (WHERE label = 0 AND score >= g.t) AS fp
    FROM long l, g GROUP BY l.model, l.attribute, l.grp, g.i, g.t
), fitted AS (
    SELECT r.model, r.attribute, r.grp, tg.target_fpr,
           min(CASE WHEN r.neg > 0 AND r.fp::DOUBLE / r.neg <= tg.target_fpr THEN r.i END) AS i, max(r.neg) AS neg
    FROM grp_rates r JOIN target tg ON tg.model = r.model
    GROUP BY r.model, r.attribute, r.grp, tg.target_fpr
),
thr AS (SELECT model, attribute, grp, CASE WHEN neg > 0 AND i IS NOT NULL THEN i::DOUBLE / 999.0 ELSE 0.5 END AS threshold FROM fitted)
SELECT l.eid, l.model, l.attribute, t.threshold, CASE WHEN l.score >= t.threshold THEN 1 ELSE 0 END AS decision
FROM long l JOIN thr t ON t.model = l.model AND t.attribute = l.attribute AND t.grp = l.grp
