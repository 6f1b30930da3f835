SELECT row_number() OVER (ORDER BY rounded DESC NULLS LAST, sigla_uf)::INTEGER AS posicao, sigla_uf,
  taxa_alfabetizacao_municipal, taxa_alfabetizacao_estadual, rounded AS gap_taxa_alfabetizacao_municipal_estadual
FROM (
  SELECT *, round(gap_taxa_alfabetizacao_municipal_estadual::DECIMAL(28, 9), 2)::DOUBLE AS rounded
  FROM gold_gap_state
)
WHERE ano = 2024
