WITH results AS (SELECT ano, id_municipio FROM silver_municipal_results WHERE rede = 'Municipal'),
  targets AS (SELECT ano, id_municipio FROM silver_municipal_targets)
SELECT *, 'sem_meta' AS lacuna FROM (FROM results EXCEPT FROM targets)
UNION ALL
SELECT *, 'sem_resultado' FROM (FROM targets EXCEPT FROM results)
