SELECT row_number() OVER (ORDER BY ano, taxa_alfabetizacao, meta_alfabetizacao)::INTEGER AS posicao,
  ano, taxa_alfabetizacao, meta_alfabetizacao, deficit_meta
FROM gold_target_national
