SELECT ano, rede, taxa_alfabetizacao, percentual_participacao, meta_alfabetizacao, deficit_meta,
  possui_resultado, possui_meta, baixa_confiabilidade
FROM rated_targets
WHERE grain = 'national'
