SELECT tabela, coluna, code::INTEGER AS codigo, count(*) AS linhas
FROM (
  SELECT tabela, unnest(['rede', 'serie']) AS coluna, unnest([rede, serie::VARCHAR]) AS code
  FROM newest_sources
  WHERE tabela IN ('municipio', 'uf', 'alunos')
)
LEFT JOIN label_of_code ON id_tabela = tabela AND nome_coluna = coluna AND chave = code
WHERE code IS NOT NULL AND label IS NULL
GROUP BY ALL
