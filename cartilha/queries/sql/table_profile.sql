SELECT tabela, row_number() OVER (ORDER BY count(data_ingestao_datalake) DESC, tabela)::INTEGER AS posicao,
  count(data_ingestao_datalake) AS linhas, len(c.colunas)::INTEGER AS colunas,
  (SELECT count(*) FROM newest_sources) AS total_linhas
FROM source_columns c LEFT JOIN newest_sources USING (tabela)
GROUP BY tabela, c.colunas
