SELECT tabela, coluna, list_contains(colunas, coluna) AS presente,
  (SELECT count(DISTINCT chave) FROM newest_dicionario WHERE id_tabela = tabela AND nome_coluna = coluna) AS qtd_chaves,
  presente AND EXISTS (
    SELECT 1 FROM newest_dicionario WHERE id_tabela = tabela AND nome_coluna = coluna AND chave IS NOT NULL
  ) AS decodificada
FROM source_columns, unnest(['rede', 'serie', 'nivel_alfabetizacao', 'percentual_participacao']) AS c(coluna)
WHERE list_contains(colunas, 'ano')
