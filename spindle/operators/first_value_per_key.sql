-- Least value per exact code-table key, with the key's row count.
SELECT grp_cd, cd, min(value_str) AS value_str, min(value_num) AS value_num, count(*) AS n_rows FROM ref_codes GROUP BY grp_cd, cd
