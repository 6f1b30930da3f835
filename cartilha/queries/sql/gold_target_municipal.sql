WITH first_results AS (
  SELECT ano, id_municipio, nome_municipio, media_portugues
  FROM silver_municipal_results
  WHERE rede = 'Municipal'
  QUALIFY row_number() OVER (PARTITION BY ano, id_municipio ORDER BY serie_codigo, media_portugues) = 1
)
SELECT ano, s.uf, id_municipio, nome_municipio, rede, taxa_alfabetizacao, percentual_participacao, meta_alfabetizacao,
  deficit_meta, possui_resultado, possui_meta, baixa_confiabilidade, nivel_alfabetizacao, media_portugues
FROM rated_targets
LEFT JOIN first_results USING (ano, id_municipio)
JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
