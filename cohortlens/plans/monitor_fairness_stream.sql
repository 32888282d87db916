-- Each (participant, model)'s latest score, decided at 0.5, per protected attribute and group.
WITH latest AS (
  SELECT eid, model, score, outcome FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY eid, model ORDER BY scored_at DESC, score DESC NULLS LAST) = 1
),
cells AS (
  SELECT eid, field_id, try_cast(trim(value) AS DOUBLE) AS x FROM field_values
  WHERE instance = 0 AND array_index = 0 AND field_id IN (9001, 9200, 9171, 9164, 9189, 9034, 9210)
  QUALIFY row_number() OVER (PARTITION BY eid, field_id ORDER BY delivered_at DESC, trim(value) DESC NULLS LAST) = 1
),
cut AS (SELECT quantile_cont(x, 0.8) AS q FROM cells WHERE field_id = 9189),
flags AS (
  SELECT eid,
    max(CASE WHEN field_id = 9001 AND x = 1 THEN 1 ELSE 0 END) AS sex,
    max(CASE WHEN field_id = 9200 AND x IN (1001, 1002, 1003) THEN 1 ELSE 0 END) AS ethnic,
    max(CASE WHEN field_id = 9171 AND x IN (1, 2, 3) THEN 1 ELSE 0 END) AS skin,
    max(CASE WHEN field_id = 9164 AND x IN (1, 2, 3, 4, 5) THEN 1 ELSE 0 END) AS country,
    max(CASE WHEN field_id = 9189 AND x < (SELECT q FROM cut) THEN 1 ELSE 0 END) AS deprivation,
    max(CASE WHEN field_id = 9034 AND 2006 - x < 65 THEN 1 ELSE 0 END) AS age,
    max(CASE WHEN field_id = 9210 AND x < 30 THEN 1 ELSE 0 END) AS bmi
  FROM cells GROUP BY eid
),
rows AS (
  SELECT model, outcome = 1 AS sick, score > 0.5 AS chosen, coalesce(sex, 0) AS sex, coalesce(ethnic, 0) AS ethnic, coalesce(skin, 0) AS skin,
    coalesce(country, 0) AS country, coalesce(deprivation, 0) AS deprivation, coalesce(age, 0) AS age, coalesce(bmi, 0) AS bmi
  FROM latest LEFT JOIN flags USING (eid) WHERE score IS NOT NULL
),
long AS (UNPIVOT rows ON sex, ethnic, skin, country, deprivation, age, bmi INTO NAME attribute VALUE grp)
SELECT model, attribute, grp, count(*) AS n_rows, count(*) FILTER (sick) AS positives, avg(chosen::INT) AS selection_rate,
  avg(chosen::INT) FILTER (sick) AS tpr, avg(chosen::INT) FILTER (NOT sick) AS fpr
FROM long GROUP BY ALL
