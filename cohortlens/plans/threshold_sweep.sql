-- Balanced accuracy, F1 and MCC of score >= i/99 for i = 0..99, per model.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT model, outcome AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
grid AS (SELECT i::INTEGER AS i, i::DOUBLE / 99.0::DOUBLE AS t FROM range(0, 100) r(i)),
c AS (
    SELECT s.model, g.i, g.t,
           (count(*) FILTER (WHERE label = 1 AND score >= t))::DOUBLE AS tp,
           (count(*) FILTER (WHERE label = 0 AND score >= t))::DOUBLE AS fp,
           (count(*) FILTER (WHERE label = 1 AND score < t))::DOUBLE AS fn,
           (count(*) FILTER (WHERE label = 0 AND score < t))::DOUBLE AS tn
    FROM s, grid g GROUP BY s.model, g.i, g.t
)
SELECT model, i, t AS threshold,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS balanced_accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM c
