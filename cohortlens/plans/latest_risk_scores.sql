-- Latest score per (eid, model): latest scored_at, ties by greater score (NULL lowest); NULL scores dropped.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn,
           min(scored_at) OVER (PARTITION BY eid, model) <> max(scored_at) OVER (PARTITION BY eid, model) AS rescored
    FROM risk_scores
)
SELECT eid, model, score, CAST(outcome AS INTEGER) AS label, scored_at, rescored
FROM ranked WHERE rn = 1 AND score IS NOT NULL
