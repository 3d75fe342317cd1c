WITH latest AS (
  SELECT * FROM (
    SELECT case_code, age_group, sex, prov_res, city_mun_res, age, date_rep_conf, batch_no,
      row_number() OVER (PARTITION BY case_code ORDER BY batch_no DESC,
        age_group DESC NULLS LAST, sex DESC NULLS LAST, prov_res DESC NULLS LAST,
        city_mun_res DESC NULLS LAST, age DESC NULLS LAST, date_rep_conf DESC NULLS LAST) AS rn
    FROM case_reports)
  WHERE rn = 1
), kept AS (
  SELECT case_code, age, age_group,
    upper(substr(trim(sex), 1, 1)) || lower(substr(trim(sex), 2)) AS sex,
    upper(trim(prov_res)) AS prov_res, city_mun_res, date_rep_conf
  FROM latest
  WHERE trim(case_code) <> '' AND trim(age_group) <> '' AND trim(sex) <> ''
    AND trim(prov_res) <> '' AND trim(city_mun_res) <> '' AND age IS NOT NULL
    AND date_rep_conf BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
), coords AS (
  SELECT upper(trim(prov_res)) AS prov,
    CAST(trim(split_part(replace(replace(prov_coord, '[', ''), ']', ''), ',', 1)) AS DOUBLE) AS lat,
    CAST(trim(split_part(replace(replace(prov_coord, '[', ''), ']', ''), ',', 2)) AS DOUBLE) AS lon
  FROM province_coords
)
SELECT k.case_code, k.age, k.age_group, k.sex, k.prov_res, k.city_mun_res, k.date_rep_conf, c.lat, c.lon
FROM kept k LEFT JOIN coords c ON k.prov_res = c.prov
