-- Related-field edges of each field page; a repeated related id keeps its last row.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(url, 'field\?id=([0-9]+)$', 1) AS INTEGER) AS field_id, page_id, html,
           contains(html, '<td class="lbl">') AS has_props
    FROM field_pages WHERE regexp_matches(url, 'field\?id=[0-9]+$')
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY field_id ORDER BY has_props DESC, page_id DESC) AS rn FROM p)
    WHERE rn = 1
),
sec AS (SELECT field_id, regexp_extract(html, '(?s)<h3>Related fields</h3>(.*?)</table>', 1) AS s FROM best),
r AS (
    SELECT field_id, unnest(regexp_extract_all(s, '<tr class="row_(?:odd|even)"><td><a href="[^"]*field\?id=([0-9]+)">[^<]*</a></td><td>(.*?)</td><td>(.*?)</td></tr>', 1)) AS rid, unnest(regexp_extract_all(s, '<tr class="row_(?:odd|even)"><td><a href="[^"]*field\?id=([0-9]+)">[^<]*</a></td><td>(.*?)</td><td>(.*?)</td></tr>', 2)) AS d,
           unnest(regexp_extract_all(s, '<tr class="row_(?:odd|even)"><td><a href="[^"]*field\?id=([0-9]+)">[^<]*</a></td><td>(.*?)</td><td>(.*?)</td></tr>', 3)) AS rel, generate_subscripts(regexp_extract_all(s, '<tr class="row_(?:odd|even)"><td><a href="[^"]*field\?id=([0-9]+)">[^<]*</a></td><td>(.*?)</td><td>(.*?)</td></tr>', 1), 1) AS pos
    FROM sec
), last AS (SELECT *, row_number() OVER (PARTITION BY field_id, rid ORDER BY pos DESC) AS k FROM r)
SELECT field_id, CAST(rid AS INTEGER) AS related_id,
       regexp_replace(regexp_replace(d, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS description,
       regexp_replace(regexp_replace(rel, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS relation
FROM last WHERE k = 1
