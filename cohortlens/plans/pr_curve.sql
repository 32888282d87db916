-- Precision and recall of score >= s at every distinct score.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT model, outcome AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P FROM s GROUP BY model),
pts AS (
    SELECT d.model, d.score AS threshold,
           (SELECT count(*) FROM s x WHERE x.model = d.model AND x.label = 1 AND x.score >= d.score) AS tp,
           (SELECT count(*) FROM s x WHERE x.model = d.model AND x.score >= d.score) AS k
    FROM (SELECT DISTINCT model, score FROM s) d
)
SELECT p.model, p.threshold, p.tp::DOUBLE / p.k AS precision,
       CASE WHEN t.P > 0 THEN p.tp::DOUBLE / t.P END AS recall
FROM pts p JOIN tot t ON t.model = p.model
