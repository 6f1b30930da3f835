SELECT row_number() OVER (ORDER BY deficit_meta, id_municipio, taxa_alfabetizacao, baixa_confiabilidade)::INTEGER
    AS posicao,
  id_municipio, nome_municipio, g.uf, taxa_alfabetizacao, meta_alfabetizacao, deficit_meta, baixa_confiabilidade
FROM gold_target_municipal g
WHERE ano = 2024 AND deficit_meta IS NOT NULL
QUALIFY posicao <= 20
