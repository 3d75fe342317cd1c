WITH patterns AS (
  SELECT concat_ws('|',
    CASE WHEN case_code IS NULL OR trim(case_code) = '' THEN 'case_code' END,
    CASE WHEN batch_no IS NULL THEN 'batch_no' END,
    CASE WHEN age IS NULL THEN 'age' END,
    CASE WHEN age_group IS NULL OR trim(age_group) = '' THEN 'age_group' END,
    CASE WHEN sex IS NULL OR trim(sex) = '' THEN 'sex' END,
    CASE WHEN date_specimen IS NULL THEN 'date_specimen' END,
    CASE WHEN date_rep_conf IS NULL THEN 'date_rep_conf' END,
    CASE WHEN date_died IS NULL THEN 'date_died' END,
    CASE WHEN date_recover IS NULL THEN 'date_recover' END,
    CASE WHEN removal_type IS NULL OR trim(removal_type) = '' THEN 'removal_type' END,
    CASE WHEN admitted IS NULL OR trim(admitted) = '' THEN 'admitted' END,
    CASE WHEN region_res IS NULL OR trim(region_res) = '' THEN 'region_res' END,
    CASE WHEN prov_res IS NULL OR trim(prov_res) = '' THEN 'prov_res' END,
    CASE WHEN city_mun_res IS NULL OR trim(city_mun_res) = '' THEN 'city_mun_res' END,
    CASE WHEN health_status IS NULL OR trim(health_status) = '' THEN 'health_status' END,
    CASE WHEN pregnant_tab IS NULL OR trim(pregnant_tab) = '' THEN 'pregnant_tab' END
  ) AS pattern
  FROM case_reports
)
SELECT pattern, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM patterns GROUP BY pattern
