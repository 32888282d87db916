-- Dictionary rows with every category listing them; NULL category when none.
WITH l AS (SELECT DISTINCT cat_code, cat_name, field_id FROM (SELECT cat_code, cat_name, unnest(field_ids) AS field_id FROM field_categories))
SELECT DISTINCT d.field_id, 'F' || d.field_id::VARCHAR AS field_name, d.field AS title, d.value_type, d.coding, l.cat_code, l.cat_name
FROM field_dictionary d LEFT JOIN l ON l.field_id = d.field_id
