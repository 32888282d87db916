-- Per model: F1-tuned threshold, exact AUC, and F1, balanced accuracy, MCC of score > t.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT eid, model, CAST(outcome AS INTEGER) AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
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
auc AS (
    SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
           / ((SELECT count(*) FROM s x WHERE x.model = p.model AND x.label = 1)::DOUBLE
              * (SELECT count(*) FROM s x WHERE x.model = p.model AND x.label = 0)) AS auc
    FROM s p JOIN s n ON p.model = n.model AND p.label = 1 AND n.label = 0
    GROUP BY p.model
)
SELECT cm.model, (tp + fn + fp + tn)::BIGINT AS n_rows, threshold, auc.auc,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS balanced_accuracy,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM cm LEFT JOIN auc ON auc.model = cm.model
