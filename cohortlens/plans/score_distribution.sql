-- 100-bin percent histogram of scores per (model, label), bins spanning each group's own range.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT eid, model, CAST(outcome AS INTEGER) AS label, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
st AS (SELECT model, label, min(score) AS lo, max(score) AS hi, count(*) AS n, (max(score) - min(score)) / 100 AS w
       FROM s GROUP BY model, label),
b AS (
    SELECT s.model, s.label,
           CASE WHEN st.w = 0 THEN 1 ELSE least(CAST(floor((s.score - st.lo) / st.w) AS INTEGER) + 1, 100) END AS bin
    FROM s JOIN st ON s.model = st.model AND s.label = st.label
), c AS (SELECT model, label, bin, count(*) AS cnt FROM b GROUP BY model, label, bin)
SELECT st.model, st.label, g.bin::INTEGER AS bin, st.lo + (g.bin - 1) * st.w AS lower, st.lo + g.bin * st.w AS upper,
       coalesce(c.cnt, 0) AS count, 100.0 * coalesce(c.cnt, 0) / st.n AS pct
FROM st CROSS JOIN range(1, 101) g(bin)
LEFT JOIN c ON c.model = st.model AND c.label = st.label AND c.bin = g.bin
