-- ROC point per distinct score (score >= s) plus the origin, with the exact tie-aware AUC.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT model, outcome AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s GROUP BY model),
pts AS (
    SELECT d.model, d.score AS threshold,
           (SELECT count(*) FROM s x WHERE x.model = d.model AND x.label = 1 AND x.score >= d.score) AS tp,
           (SELECT count(*) FROM s x WHERE x.model = d.model AND x.label = 0 AND x.score >= d.score) AS fp
    FROM (SELECT DISTINCT model, score FROM s) d
),
auc AS (
    SELECT p.model,
           sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) / (t.P::DOUBLE * t.N) AS auc
    FROM s p JOIN s n ON p.model = n.model AND p.label = 1 AND n.label = 0 JOIN tot t ON t.model = p.model
    GROUP BY p.model, t.P, t.N
)
SELECT q.model, q.threshold,
       CASE WHEN t.P > 0 AND t.N > 0 THEN q.fp::DOUBLE / t.N END AS fpr,
       CASE WHEN t.P > 0 AND t.N > 0 THEN q.tp::DOUBLE / t.P END AS tpr,
       a.auc
FROM (SELECT * FROM pts UNION ALL SELECT model, NULL, 0, 0 FROM tot) q
JOIN tot t ON t.model = q.model LEFT JOIN auc a ON a.model = q.model
