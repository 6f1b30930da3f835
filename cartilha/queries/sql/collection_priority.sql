WITH results AS (
  SELECT ano, r.uf, id_municipio, taxa_alfabetizacao AS measured
  FROM silver_municipal_results r WHERE rede = 'Municipal'
)
SELECT ano, uf, count(DISTINCT id_municipio) AS municipios,
  municipios - count(DISTINCT id_municipio) FILTER (possui_meta) AS sem_meta,
  municipios - count(DISTINCT id_municipio) FILTER (possui_resultado OR measured IS NOT NULL) AS sem_resultado,
  count(DISTINCT id_municipio) FILTER (baixa_confiabilidade) AS baixa_participacao
FROM gold_target_municipal FULL JOIN results USING (ano, uf, id_municipio)
GROUP BY ano, uf
