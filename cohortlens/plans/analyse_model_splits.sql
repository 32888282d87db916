-- Stratified hash split per (model, label); F1 threshold tuned on validation; seven metrics per split.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT eid, model, CAST(outcome AS INTEGER) AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
h AS (
    SELECT s.*, row_number() OVER (PARTITION BY model, label ORDER BY ('0x' || substr(md5('split:' || eid::VARCHAR), 1, 8))::BIGINT, eid) AS rk,
           count(*) OVER (PARTITION BY model, label) AS n
    FROM s
), sp AS (
    SELECT *, CASE WHEN rk <= n - ceil(n / 4.0) THEN 'train'
                   WHEN rk <= n - ceil(n / 4.0) + ceil(2 * ceil(n / 4.0) / 3.0) THEN 'test' ELSE 'validation' END AS split
    FROM h
),
grid AS (SELECT i::INTEGER AS i, i::DOUBLE / 100.0::DOUBLE AS t FROM range(0, 100) r(i)),
sw AS (
    SELECT v.model, g.i, g.t,
           count(*) FILTER (WHERE label = 1 AND score >= t) AS tp,
           count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
           count(*) FILTER (WHERE label = 1 AND score < t) AS fn
    FROM sp v, grid g WHERE v.split = 'validation' GROUP BY v.model, g.i, g.t
), best AS (
    SELECT model, t, row_number() OVER (PARTITION BY model ORDER BY
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END DESC, i) AS rk
    FROM sw
), cm AS (
    SELECT sp.model, sp.split, b.t AS threshold,
           (count(*) FILTER (WHERE label = 1 AND score > b.t))::DOUBLE AS tp,
           (count(*) FILTER (WHERE label = 1 AND NOT score > b.t))::DOUBLE AS fn,
           (count(*) FILTER (WHERE label = 0 AND score > b.t))::DOUBLE AS fp,
           (count(*) FILTER (WHERE label = 0 AND NOT score > b.t))::DOUBLE AS tn
    FROM sp JOIN best b ON sp.model = b.model AND b.rk = 1 GROUP BY sp.model, sp.split, b.t
), auc AS (
    SELECT p.model, p.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
           / (count(DISTINCT p.eid)::DOUBLE * count(DISTINCT n.eid)) AS auc
    FROM sp p JOIN sp n ON p.model = n.model AND p.split = n.split AND p.label = 1 AND n.label = 0
    GROUP BY p.model, p.split
)
SELECT cm.model, cm.split, threshold, auc.auc, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS balanced_accuracy,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity
FROM cm LEFT JOIN auc ON auc.model = cm.model AND auc.split = cm.split
