SELECT row_number() OVER (ORDER BY rounded DESC, id_municipio)::INTEGER AS posicao, id_municipio, nome_municipio, g.uf,
  taxa_alfabetizacao_municipal, taxa_alfabetizacao_estadual, rounded AS gap_taxa_alfabetizacao_municipal_estadual
FROM (
  SELECT *, round(gap_taxa_alfabetizacao_municipal_estadual::DECIMAL(28, 9), 2)::DOUBLE AS rounded
  FROM gold_gap_municipal
) g
WHERE ano = 2024 AND rounded IS NOT NULL
QUALIFY posicao <= 20
