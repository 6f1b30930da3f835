SELECT tabela, ano, count(data_ingestao_datalake) AS linhas, min(ano) OVER per_table AS primeiro_ano,
  max(ano) OVER per_table AS ultimo_ano, nullif(count(ano) OVER per_table, 0) AS qtd_anos, ano IS NULL AS estatica
FROM source_columns LEFT JOIN newest_sources USING (tabela)
WHERE ano IS NOT NULL OR NOT list_contains(colunas, 'ano')
GROUP BY tabela, ano
WINDOW per_table AS (PARTITION BY tabela)
