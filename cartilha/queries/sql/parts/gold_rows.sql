-- The five Gold tables, stacked, with the deficit or the rate gap as their value.
SELECT 'indicador_vs_meta_municipal' AS tabela, ano, uf, deficit_meta AS valor FROM gold_target_municipal
UNION ALL SELECT 'indicador_vs_meta_uf', ano, NULL, deficit_meta FROM gold_target_state
UNION ALL SELECT 'indicador_vs_meta_brasil', ano, NULL, deficit_meta FROM gold_target_national
UNION ALL SELECT 'desigualdade_por_rede_municipio', ano, uf, gap_taxa_alfabetizacao_municipal_estadual
FROM gold_gap_municipal
UNION ALL SELECT 'desigualdade_por_rede_uf', ano, NULL, gap_taxa_alfabetizacao_municipal_estadual
FROM gold_gap_state
