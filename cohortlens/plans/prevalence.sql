-- Share of positives per model over the latest scores.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM risk_scores
), s AS (SELECT model, outcome AS label FROM ranked WHERE rn = 1 AND score IS NOT NULL)
SELECT model, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS positives,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS prevalence
FROM s GROUP BY model
