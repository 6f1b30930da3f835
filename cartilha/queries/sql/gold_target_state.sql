WITH first_results AS (
  SELECT ano, sigla_uf, media_portugues
  FROM silver_state_results
  WHERE rede = 'Pública (Estadual e Municipal)'
  QUALIFY row_number() OVER (PARTITION BY ano, sigla_uf ORDER BY serie_codigo, media_portugues) = 1
)
SELECT ano, sigla_uf, rede, taxa_alfabetizacao, percentual_participacao, meta_alfabetizacao, deficit_meta,
  possui_resultado, possui_meta, baixa_confiabilidade, media_portugues
FROM rated_targets LEFT JOIN first_results USING (ano, sigla_uf)
WHERE grain = 'state'
