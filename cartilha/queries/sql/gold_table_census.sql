SELECT 'indicador_vs_meta_municipal' AS tabela, count(*) AS total_linhas FROM gold_target_municipal
UNION ALL SELECT 'indicador_vs_meta_uf', count(*) FROM gold_target_state
UNION ALL SELECT 'indicador_vs_meta_brasil', count(*) FROM gold_target_national
UNION ALL SELECT 'desigualdade_por_rede_municipio', count(*) FROM gold_gap_municipal
UNION ALL SELECT 'desigualdade_por_rede_uf', count(*) FROM gold_gap_state
