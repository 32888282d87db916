-- Weight n / (2 n_class) of every training row.
WITH targets AS (SELECT * FROM (VALUES ('I10')) t(target)),
subjects AS (SELECT eid FROM field_values UNION SELECT eid FROM diag_codes),
codes AS (SELECT DISTINCT eid, array_index, NULLIF(trim(code), '') AS code FROM diag_codes),
dates AS (SELECT eid, array_index, max(TRY_CAST(CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(event_date) END AS DATE)) AS d FROM diag_dates GROUP BY eid, array_index),
m AS (SELECT DISTINCT t.target, c.eid, c.array_index FROM codes c JOIN targets t ON starts_with(c.code, t.target)),
firstslot AS (SELECT target, eid, min(array_index) AS slot FROM m GROUP BY target, eid),
fd AS (SELECT f.target, f.eid, d.d FROM firstslot f LEFT JOIN dates d ON d.eid = f.eid AND d.array_index = f.slot),
base AS (SELECT eid, max(assessment_date) AS b FROM baseline_visits GROUP BY eid),
pos AS (SELECT fd.target, fd.eid, coalesce(fd.d IS NOT NULL AND bs.b IS NOT NULL AND fd.d <= bs.b, false) AS prevalent
        FROM fd LEFT JOIN base bs ON bs.eid = fd.eid),
labels AS (
    SELECT t.target, s.eid, CASE WHEN p.eid IS NULL THEN 0 ELSE 1 END AS label
    FROM subjects s CROSS JOIN targets t LEFT JOIN pos p ON p.eid = s.eid AND p.target = t.target
    WHERE t.target IN (SELECT target FROM m) AND NOT coalesce(p.prevalent, false)
),
lab AS (SELECT eid, label FROM labels WHERE target = 'I10'),
rk AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('split:' || eid::VARCHAR), 1, 8))::BIGINT, eid) AS r,
              count(*) OVER (PARTITION BY label) AS n FROM lab),
split AS (
    SELECT eid, label, CASE WHEN r <= n - ceil(n / 4.0) THEN 'train'
                            WHEN r <= n - ceil(n / 4.0) + ceil(2 * ceil(n / 4.0) / 3.0) THEN 'test' ELSE 'validation' END AS split
    FROM rk
), train AS (SELECT eid, label FROM split WHERE split = 'train')
SELECT eid, label, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY label)) AS weight FROM train
