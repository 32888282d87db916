-- Seven 0/1 flags per participant from the latest baseline cell of each field; a missing value gives 0.
WITH ranked AS (
    SELECT eid, field_id, TRY_CAST(trim(value) AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, NULLIF(trim(value), '') DESC NULLS LAST) AS rn
    FROM field_values WHERE instance = 0 AND array_index = 0
), cells AS (SELECT eid, field_id, x FROM ranked WHERE rn = 1 AND x IS NOT NULL),
cut AS (SELECT quantile_cont(x, 0.8) AS q FROM cells WHERE field_id = 9189)
SELECT p.eid,
       count(*) FILTER (WHERE field_id = 9001 AND x = 1)::INTEGER AS pa_sex,
       count(*) FILTER (WHERE field_id = 9200 AND x IN (1001, 1002, 1003))::INTEGER AS pa_ethnic,
       count(*) FILTER (WHERE field_id = 9171 AND x IN (1, 2, 3))::INTEGER AS pa_skin,
       count(*) FILTER (WHERE field_id = 9164 AND x IN (1, 2, 3, 4, 5))::INTEGER AS pa_country,
       count(*) FILTER (WHERE field_id = 9189 AND x < (SELECT q FROM cut))::INTEGER AS pa_deprivation,
       count(*) FILTER (WHERE field_id = 9034 AND 2006 - x < 65)::INTEGER AS pa_age,
       count(*) FILTER (WHERE field_id = 9210 AND x < 30)::INTEGER AS pa_bmi
FROM (SELECT DISTINCT eid FROM field_values WHERE eid IS NOT NULL) p LEFT JOIN cells c ON c.eid = p.eid
GROUP BY p.eid
