-- Confusion counts of score > t at each model's F1-optimal threshold of i/100 (score >= t, lowest on ties).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT model, outcome AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
grid AS (SELECT i::INTEGER AS i, i::DOUBLE / 100.0::DOUBLE AS t FROM range(0, 100) r(i)),
sw AS (
    SELECT s.model, g.i, g.t,
           count(*) FILTER (WHERE label = 1 AND score >= t) AS tp,
           count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
           count(*) FILTER (WHERE label = 1 AND score < t) AS fn
    FROM s, grid g GROUP BY s.model, g.i, g.t
), best AS (
    SELECT model, t, row_number() OVER (PARTITION BY model ORDER BY
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END DESC, i) AS rk
    FROM sw
)
SELECT s.model, b.t AS threshold,
       count(*) FILTER (WHERE label = 1 AND score > b.t) AS tp,
       count(*) FILTER (WHERE label = 1 AND NOT score > b.t) AS fn,
       count(*) FILTER (WHERE label = 0 AND score > b.t) AS fp,
       count(*) FILTER (WHERE label = 0 AND NOT score > b.t) AS tn
FROM s JOIN best b ON s.model = b.model AND b.rk = 1
GROUP BY s.model, b.t
