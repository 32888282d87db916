-- Average precision: sum over distinct scores of (positives at s / P) * precision(score >= s).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT model, outcome AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
d AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS k FROM s GROUP BY model, score),
c AS (
    SELECT model, score, pos,
           sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS cum_pos,
           sum(k) OVER (PARTITION BY model ORDER BY score DESC) AS cum_k,
           sum(pos) OVER (PARTITION BY model) AS P
    FROM d
)
SELECT model, CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE / P * (cum_pos::DOUBLE / cum_k)) END AS average_precision
FROM c GROUP BY model
