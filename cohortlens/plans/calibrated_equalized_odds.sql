-- Calibrated equalised odds: the cheaper group's rows take its base rate when md5 draw < alpha; decide at 0.5.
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
),
st AS (
    SELECT model, attribute, grp, avg(label) AS mu,
           avg(CASE WHEN label = 0 THEN score END) AS gfpr, avg(CASE WHEN label = 1 THEN 1 - score END) AS gfnr
    FROM long GROUP BY model, attribute, grp
), c AS (SELECT *, (1 - mu) * gfpr + mu * gfnr AS cost FROM st),
a AS (
    SELECT x.model, x.attribute, x.grp, x.mu,
           CASE WHEN x.cost < y.cost AND 2 * x.mu * (1 - x.mu) - x.cost <> 0
                THEN (y.cost - x.cost) / (2 * x.mu * (1 - x.mu) - x.cost) ELSE 0.0 END AS raw
    FROM c x LEFT JOIN c y ON y.model = x.model AND y.attribute = x.attribute AND y.grp <> x.grp
), f AS (SELECT *, least(greatest(raw, 0.0), 1.0) AS alpha, coalesce(raw < 0 OR raw > 1, false) AS clamped FROM a),
r AS (
    SELECT l.eid, l.model, l.attribute, f.alpha, f.clamped,
           CASE WHEN ('0x' || substr(md5('ceo:' || l.eid::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < f.alpha THEN f.mu ELSE l.score END AS new_score
    FROM long l JOIN f ON f.model = l.model AND f.attribute = l.attribute AND f.grp = l.grp
)
SELECT eid, model, attribute, new_score, CASE WHEN new_score > 0.5 THEN 1 ELSE 0 END AS decision, alpha, clamped FROM r
