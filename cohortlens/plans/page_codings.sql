-- Values and meanings of each categorical field page's coding, read from the coding's page.
WITH p AS (
    SELECT TRY_CAST(regexp_extract(url, 'field\?id=([0-9]+)$', 1) AS INTEGER) AS field_id, page_id, html,
           contains(html, '<td class="lbl">') AS has_props
    FROM field_pages WHERE regexp_matches(url, 'field\?id=[0-9]+$')
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY field_id ORDER BY has_props DESC, page_id DESC) AS rn FROM p)
    WHERE rn = 1
),
fields AS (
    SELECT field_id, TRY_CAST(regexp_extract(html, 'coding\?id=([0-9]+)"', 1) AS INTEGER) AS coding
    FROM best
    WHERE has_props AND starts_with(regexp_replace(regexp_extract(html, '(?s)<td class="lbl">Value type:</td><td class="val">(.*?)</td>', 1), '^\s+|\s+$', '', 'g'), 'Categorical')
      AND regexp_matches(html, 'coding\?id=[0-9]+"')
), cp AS (
    SELECT * FROM (
        SELECT TRY_CAST(regexp_extract(url, 'coding\?id=([0-9]+)$', 1) AS INTEGER) AS coding, page_id, html,
               row_number() OVER (PARTITION BY regexp_extract(url, 'coding\?id=([0-9]+)$', 1)
                                  ORDER BY contains(html, '<td class="lbl">') DESC, page_id DESC) AS rn
        FROM field_pages WHERE regexp_matches(url, 'coding\?id=[0-9]+$')) WHERE rn = 1
), e AS (
    SELECT coding, unnest(regexp_extract_all(html, '<td class="int">(.*?)</td><td class="txt">(.*?)</td>', 1)) AS v, unnest(regexp_extract_all(html, '<td class="int">(.*?)</td><td class="txt">(.*?)</td>', 2)) AS m,
           generate_subscripts(regexp_extract_all(html, '<td class="int">(.*?)</td><td class="txt">(.*?)</td>', 1), 1) AS pos
    FROM cp
), last AS (SELECT coding, regexp_replace(v, '^\s+|\s+$', '', 'g') AS value, regexp_replace(m, '^\s+|\s+$', '', 'g') AS meaning,
                   row_number() OVER (PARTITION BY coding, regexp_replace(v, '^\s+|\s+$', '', 'g') ORDER BY pos DESC) AS k FROM e)
SELECT f.field_id, f.coding, l.value, l.meaning FROM fields f JOIN last l ON l.coding = f.coding AND l.k = 1
