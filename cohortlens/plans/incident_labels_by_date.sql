-- Incident labels dated by the earliest known matching diagnosis.
WITH targets AS (SELECT * FROM (VALUES ('I10'), ('G20')) t(target)),
subjects AS (SELECT eid FROM field_values UNION SELECT eid FROM diag_codes),
codes AS (SELECT DISTINCT eid, array_index, NULLIF(trim(code), '') AS code FROM diag_codes),
dates AS (SELECT eid, array_index, max(TRY_CAST(CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(event_date) END AS DATE)) AS d FROM diag_dates GROUP BY eid, array_index),
m AS (SELECT DISTINCT t.target, c.eid, c.array_index FROM codes c JOIN targets t ON starts_with(c.code, t.target)),
fd AS (SELECT m.target, m.eid, min(d.d) AS d FROM m LEFT JOIN dates d ON d.eid = m.eid AND d.array_index = m.array_index
       GROUP BY m.target, m.eid),
base AS (SELECT eid, max(assessment_date) AS b FROM baseline_visits GROUP BY eid),
pos AS (SELECT fd.target, fd.eid, coalesce(fd.d IS NOT NULL AND bs.b IS NOT NULL AND fd.d <= bs.b, false) AS prevalent
        FROM fd LEFT JOIN base bs ON bs.eid = fd.eid),
labels AS (
    SELECT t.target, s.eid, CASE WHEN p.eid IS NULL THEN 0 ELSE 1 END AS label
    FROM subjects s CROSS JOIN targets t LEFT JOIN pos p ON p.eid = s.eid AND p.target = t.target
    WHERE t.target IN (SELECT target FROM m) AND NOT coalesce(p.prevalent, false)
)
SELECT target, eid, label FROM labels
