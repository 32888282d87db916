-- Decoded baseline cells of every field with metadata (dictionary first, stored field page otherwise).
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
), cells AS (
    SELECT eid, field_id, NULLIF(trim(value), '') AS v, delivered_at
    FROM field_values WHERE instance = 0 AND array_index = 0
), best AS (
    SELECT eid, field_id, v, row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, v DESC NULLS LAST) AS rn
    FROM cells
)
SELECT b.eid, b.field_id, 'F' || b.field_id::VARCHAR AS field_name, coalesce(l.meaning, b.v) AS value
FROM best b JOIN (SELECT DISTINCT field_id FROM meta) m ON m.field_id = b.field_id
LEFT JOIN lookup l ON l.field_id = b.field_id AND l.key = (CASE WHEN regexp_full_match(b.v, '[+-]?[0-9]+(\.0*)?')
            THEN 'n:' || CAST(CAST(TRY_CAST(b.v AS DECIMAL(38, 6)) AS DECIMAL(38, 0)) AS VARCHAR) ELSE 't:' || b.v END)
WHERE b.rn = 1 AND b.v IS NOT NULL
