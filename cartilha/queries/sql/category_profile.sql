WITH counts AS (
  SELECT tabela, coluna, v, count(*) AS linhas
  FROM (SELECT tabela, unnest(['rede', 'serie']) AS coluna, unnest([rede, serie::VARCHAR]) AS v FROM newest_sources)
  JOIN source_columns USING (tabela)
  WHERE list_contains(colunas, coluna)
  GROUP BY ALL
)
SELECT tabela, coluna, row_number() OVER (per_column ORDER BY linhas DESC, coalesce(v, '(NULO)'))::INTEGER AS posicao,
  coalesce(v, '(NULO)') AS valor, linhas, 100 * linhas / sum(linhas) OVER per_column AS percentual,
  count(v) OVER per_column AS valores_unicos
FROM counts
WINDOW per_column AS (PARTITION BY tabela, coluna)
QUALIFY posicao <= 10
