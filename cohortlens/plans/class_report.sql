-- Per-class precision, recall, F1, support with macro and support-weighted averages.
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
per AS (
    SELECT model, '1' AS row_label, coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r, tp + fn AS support FROM cm
    UNION ALL
    SELECT model, '0', coalesce(tn / nullif(tn + fn, 0), 0), coalesce(tn / nullif(tn + fp, 0), 0), tn + fp FROM cm
), per2 AS (
    SELECT model, row_label, p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1, support FROM per
)
SELECT model, row_label, precision, recall, f1, support::BIGINT AS support FROM per2
UNION ALL
SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per2 GROUP BY model
UNION ALL
SELECT model, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM per2 GROUP BY model
