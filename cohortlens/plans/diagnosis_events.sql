-- Diagnosis codes paired with their slot's date; slots from either side kept.
WITH c AS (SELECT DISTINCT eid, array_index, NULLIF(trim(code), '') AS code FROM diag_codes),
d AS (SELECT eid, array_index, max(TRY_CAST(CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(event_date) END AS DATE)) AS event_date FROM diag_dates GROUP BY eid, array_index)
SELECT coalesce(c.eid, d.eid) AS eid, coalesce(c.array_index, d.array_index) AS array_index, c.code, d.event_date,
       d.event_date IS NULL AS date_unknown
FROM c FULL JOIN d ON c.eid = d.eid AND c.array_index = d.array_index
