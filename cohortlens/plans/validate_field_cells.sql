-- Delivered lines set aside with their first failing reason: unknown field, duplicate copy, bad value.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(url, 'field\?id=([0-9]+)$', 1) AS INTEGER) AS field_id, page_id, html,
           contains(html, '<td class="lbl">') AS has_props
    FROM field_pages WHERE regexp_matches(url, 'field\?id=[0-9]+$')
), fp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY field_id ORDER BY has_props DESC, page_id DESC) AS rn FROM p)
    WHERE rn = 1 AND has_props
), meta AS (
    SELECT field_id, value_type, coding, 'dictionary' AS source FROM field_dictionary
    UNION ALL
    SELECT field_id,
           regexp_replace(regexp_extract(html, '(?s)<td class="lbl">Value type:</td><td class="val">(.*?)</td>', 1), '^\s+|\s+$', '', 'g') AS value_type,
           CASE WHEN regexp_matches(html, 'coding\?id=[0-9]+"') THEN TRY_CAST(regexp_extract(html, 'coding\?id=([0-9]+)"', 1) AS INTEGER) END,
           'page'
    FROM fp WHERE field_id NOT IN (SELECT field_id FROM field_dictionary)
), cp AS (
    SELECT * FROM (
        SELECT TRY_CAST(regexp_extract(url, 'coding\?id=([0-9]+)$', 1) AS INTEGER) AS coding, html,
               row_number() OVER (PARTITION BY regexp_extract(url, 'coding\?id=([0-9]+)$', 1)
                                  ORDER BY contains(html, '<td class="lbl">') DESC, page_id DESC) AS rn
        FROM field_pages WHERE regexp_matches(url, 'coding\?id=[0-9]+$')) WHERE rn = 1
), pe AS (
    SELECT coding, unnest(regexp_extract_all(html, '<td class="int">(.*?)</td><td class="txt">(.*?)</td>', 1)) AS v, unnest(regexp_extract_all(html, '<td class="int">(.*?)</td><td class="txt">(.*?)</td>', 2)) AS m,
           generate_subscripts(regexp_extract_all(html, '<td class="int">(.*?)</td><td class="txt">(.*?)</td>', 1), 1) AS pos
    FROM cp
), page_entries AS (
    SELECT coding, value, meaning FROM (
        SELECT coding, regexp_replace(v, '^\s+|\s+$', '', 'g') AS value, regexp_replace(m, '^\s+|\s+$', '', 'g') AS meaning,
               row_number() OVER (PARTITION BY coding, regexp_replace(v, '^\s+|\s+$', '', 'g') ORDER BY pos DESC) AS k FROM pe) WHERE k = 1
), lookup_src AS (
    SELECT DISTINCT coding, value, meaning, 'dictionary' AS source FROM codings
    UNION ALL SELECT coding, value, meaning, 'page' FROM page_entries
), lookup AS (
    SELECT m.field_id, CASE WHEN regexp_full_match(l.value, '[+-]?[0-9]+(\.0*)?')
            THEN 'n:' || CAST(CAST(TRY_CAST(l.value AS DECIMAL(38, 6)) AS DECIMAL(38, 0)) AS VARCHAR) ELSE 't:' || l.value END AS key, min(l.meaning) AS meaning
    FROM meta m JOIN lookup_src l ON l.coding = m.coding AND l.source = m.source
    WHERE m.coding IS NOT NULL AND (m.source = 'dictionary' OR starts_with(m.value_type, 'Categorical'))
    GROUP BY m.field_id, CASE WHEN regexp_full_match(l.value, '[+-]?[0-9]+(\.0*)?')
            THEN 'n:' || CAST(CAST(TRY_CAST(l.value AS DECIMAL(38, 6)) AS DECIMAL(38, 0)) AS VARCHAR) ELSE 't:' || l.value END
),
mt AS (SELECT field_id, min(value_type) AS value_type FROM meta GROUP BY field_id),
lines AS (
    SELECT eid, field_id, instance, array_index, value, delivered_at, count(*) AS copies, NULLIF(trim(value), '') AS v
    FROM field_values GROUP BY eid, field_id, instance, array_index, value, delivered_at
), judged AS (
    SELECT l.*, mt.field_id IS NULL AS unknown,
           l.v IS NOT NULL AND NOT (
               CASE WHEN mt.value_type IN ('Continuous', 'Integer')
                        THEN TRY_CAST(l.v AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(l.v AS DOUBLE)) AND NOT isinf(TRY_CAST(l.v AS DOUBLE))
                    WHEN mt.value_type = 'Date'
                        THEN regexp_full_match(l.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(l.v AS DATE) IS NOT NULL
                    WHEN mt.value_type = 'Time'
                        THEN regexp_full_match(l.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                             AND TRY_STRPTIME(l.v, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                    ELSE true END)
           AND NOT ((l.field_id = 9438 AND l.v IN ('Less than one', 'Do not know', 'Prefer not to answer'))
                    OR (l.field_id = 9400 AND l.v = 'T'))
           AND NOT EXISTS (SELECT 1 FROM lookup k WHERE k.field_id = l.field_id AND k.key = (CASE WHEN regexp_full_match(l.v, '[+-]?[0-9]+(\.0*)?')
            THEN 'n:' || CAST(CAST(TRY_CAST(l.v AS DECIMAL(38, 6)) AS DECIMAL(38, 0)) AS VARCHAR) ELSE 't:' || l.v END)) AS bad
    FROM lines l LEFT JOIN mt ON mt.field_id = l.field_id
), failing AS (
    SELECT *, 'unknown_field' AS reason, copies AS n FROM judged WHERE unknown
    UNION ALL SELECT *, 'duplicate', copies - 1 FROM judged WHERE NOT unknown AND copies > 1
    UNION ALL SELECT *, 'bad_value', 1 FROM judged WHERE NOT unknown AND bad
)
SELECT eid, field_id, instance, array_index, value, delivered_at, reason
FROM failing, range(n) r(i)
