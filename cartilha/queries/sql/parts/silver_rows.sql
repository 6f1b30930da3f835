-- The five Silver tables, stacked.
SELECT 'municipio' AS tabela, * FROM silver_municipal_results
UNION ALL BY NAME SELECT 'uf' AS tabela, * FROM silver_state_results
UNION ALL BY NAME SELECT 'meta_alfabetizacao_municipio' AS tabela, * FROM silver_municipal_targets
UNION ALL BY NAME SELECT 'meta_alfabetizacao_uf' AS tabela, * FROM silver_state_targets
UNION ALL BY NAME SELECT 'meta_alfabetizacao_brasil' AS tabela, * FROM silver_national_targets
