-- Flagship audit: F1-tuned threshold per model, then gaps between flag 0 and flag 1 of decisions score > t.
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
dec AS (SELECT s.*, b.t, CASE WHEN s.score > b.t THEN 1 ELSE 0 END AS d FROM s JOIN best b ON s.model = b.model AND b.rk = 1),
long AS (
    SELECT model, 'sex' AS attribute, pa_sex AS grp, label, d FROM dec
    UNION ALL SELECT model, 'age', pa_age, label, d FROM dec
    UNION ALL SELECT model, 'bmi', pa_bmi, label, d FROM dec
), g AS (
    SELECT model, attribute, grp, count(*) AS n, avg(d) AS sel,
           CASE WHEN sum(label) > 0 THEN sum(d * label)::DOUBLE / sum(label) END AS tpr,
           CASE WHEN sum(1 - label) > 0 THEN sum(d * (1 - label))::DOUBLE / sum(1 - label) END AS fpr
    FROM long GROUP BY model, attribute, grp
), attrs AS (SELECT DISTINCT model, attribute FROM long),
gap AS (
    SELECT a.model, a.attribute, coalesce(u.n, 0) AS n_u, coalesce(p.n, 0) AS n_p,
           CASE WHEN p.sel <> 0 THEN u.sel / p.sel END AS disparate_impact,
           u.tpr - p.tpr AS opportunity_gap, u.fpr - p.fpr AS fpr_gap,
           (abs(u.tpr - p.tpr) + abs(u.fpr - p.fpr)) / 2 AS odds_error
    FROM attrs a
    LEFT JOIN g u ON u.model = a.model AND u.attribute = a.attribute AND u.grp = 0
    LEFT JOIN g p ON p.model = a.model AND p.attribute = a.attribute AND p.grp = 1
)
SELECT gap.model, gap.attribute, (cm.tp + cm.fn)::BIGINT AS positives, cm.threshold, cm.best_f1,
       n_u AS n_unprivileged, n_p AS n_privileged, disparate_impact, opportunity_gap, fpr_gap, odds_error
FROM gap JOIN cm ON cm.model = gap.model
