-- Equal-width percent histogram of field 9189 with its 0.8-quantile cut-off.
WITH cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0 AND field_id = 9189
), best AS (
    SELECT eid, field_id, v, row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
), vals AS (
    SELECT eid, field_id, CASE WHEN isnan(TRY_CAST(v AS DOUBLE)) OR isinf(TRY_CAST(v AS DOUBLE)) THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS x
    FROM best WHERE rn = 1
),
v AS (SELECT x FROM vals WHERE x IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, least(100, count(DISTINCT x)) AS bins FROM v),
st2 AS (SELECT *, (hi - lo) / bins AS w FROM st),
b AS (SELECT CASE WHEN st2.w = 0 THEN 1 ELSE least(CAST(floor((v.x - st2.lo) / st2.w) AS BIGINT) + 1, st2.bins) END AS bin
      FROM v, st2),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
q AS (SELECT quantile_cont(x, 0.8) AS cutoff FROM v)
SELECT g.bin::INTEGER AS bin, st2.lo + (g.bin - 1) * st2.w AS lower, st2.lo + g.bin * st2.w AS upper,
       coalesce(c.cnt, 0) AS count, 100.0 * coalesce(c.cnt, 0) / st2.n AS pct, q.cutoff
FROM st2 CROSS JOIN q CROSS JOIN range(1, (SELECT bins FROM st2) + 1) g(bin) LEFT JOIN c ON c.bin = g.bin
