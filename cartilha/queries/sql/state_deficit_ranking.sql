SELECT row_number() OVER (ORDER BY deficit_meta, sigla_uf, taxa_alfabetizacao, meta_alfabetizacao)::INTEGER AS posicao,
  sigla_uf, taxa_alfabetizacao, meta_alfabetizacao, deficit_meta, possui_resultado
FROM gold_target_state
WHERE ano = 2024
