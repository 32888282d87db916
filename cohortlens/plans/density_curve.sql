-- Gaussian kernel density per (model, label) at x = i/100, bandwidth sd * n^(-1/5).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT eid, model, CAST(outcome AS INTEGER) AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
st AS (SELECT model, label, count(*) AS n, stddev_samp(score) * pow(count(*)::DOUBLE, -0.2) AS h FROM s GROUP BY model, label),
g AS (SELECT i::INTEGER AS i, i::DOUBLE / 100.0 AS x FROM range(0, 101) r(i))
SELECT st.model, st.label, g.i, g.x,
       CASE WHEN st.n >= 2 AND st.h > 0 THEN
           (SELECT avg(exp(-(((g.x - s.score) / st.h) ^ 2) / 2) / (st.h * sqrt(2 * pi())))
            FROM s WHERE s.model = st.model AND s.label = st.label) END AS density
FROM st CROSS JOIN g
