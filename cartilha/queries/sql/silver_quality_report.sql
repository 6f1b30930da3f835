WITH per_table AS (
  SELECT tabela, list_contains(colunas, 'serie') AS coded, tabela <> 'meta_alfabetizacao_brasil' AS has_entity,
    count(ano) - count(DISTINCT (id_municipio, sigla_uf, ano, rede_codigo)) FILTER (ano IS NOT NULL) AS duplicates,
    count(ano) - count(coalesce(id_municipio, sigla_uf)) AS null_entities,
    count(ano) - count(taxa_alfabetizacao) AS null_rates,
    count(ano) - count(rede) AS null_networks,
    count(rede_codigo) FILTER (rede IS NULL) AS undecoded_networks,
    count(serie_codigo) FILTER (serie IS NULL) AS undecoded_grades,
    colunas[2] AS entity
  FROM source_columns LEFT JOIN silver_rows USING (tabela)
  WHERE list_contains(colunas, 'taxa_alfabetizacao')
  GROUP BY tabela, colunas
), states_without_targets AS (
  SELECT ano, sigla_uf FROM silver_state_results WHERE rede = 'Pública (Estadual e Municipal)'
  EXCEPT SELECT ano, sigla_uf FROM silver_state_targets
)
SELECT 'duplicidade' AS secao, tabela, 'linhas_duplicadas' AS item, duplicates AS valor FROM per_table
UNION ALL SELECT 'nulos', tabela, entity, null_entities FROM per_table WHERE has_entity
UNION ALL SELECT 'nulos', tabela, 'ano', 0 FROM per_table WHERE has_entity
UNION ALL SELECT 'nulos', tabela, 'taxa_alfabetizacao', null_rates FROM per_table WHERE has_entity
UNION ALL SELECT 'nulos', tabela, 'rede', null_networks FROM per_table WHERE coded
UNION ALL SELECT 'decodificacao', tabela, 'rede', undecoded_networks FROM per_table WHERE coded
UNION ALL SELECT 'decodificacao', tabela, 'serie', undecoded_grades FROM per_table WHERE coded
UNION ALL SELECT 'integridade_referencial', 'municipio', 'sem_meta_correspondente', count(*)
FROM key_difference WHERE lacuna = 'sem_meta'
UNION ALL SELECT 'integridade_referencial', 'municipio', 'sem_resultado_correspondente', count(*)
FROM key_difference WHERE lacuna = 'sem_resultado'
UNION ALL SELECT 'integridade_referencial', 'uf', 'sem_meta_correspondente', count(*) FROM states_without_targets
UNION ALL SELECT 'integridade_referencial', 'uf', 'sem_resultado_correspondente', count(*) FROM states_without_results
