WITH latest AS (
  SELECT * FROM (
    SELECT case_code, batch_no, prov_res, date_rep_conf,
      row_number() OVER (PARTITION BY case_code ORDER BY batch_no DESC, prov_res DESC NULLS LAST,
                         date_rep_conf DESC NULLS LAST) AS rn
    FROM case_reports)
  WHERE rn = 1
), counts AS (
  SELECT upper(trim(prov_res)) AS prov_res, strftime(date_rep_conf, '%Y-%m') AS month,
         CAST(count(*) AS BIGINT) AS cases
  FROM latest
  WHERE date_rep_conf IS NOT NULL AND prov_res IS NOT NULL AND trim(prov_res) <> ''
  GROUP BY 1, 2
)
SELECT prov_res, month, cases,
  sum(cases) OVER (PARTITION BY prov_res ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / sum(cases) OVER (PARTITION BY prov_res) AS cum_share
FROM counts
