SELECT id_tabela, nome_coluna, count(DISTINCT chave) AS qtd_chaves,
  coalesce(array_to_string(list_sort(list_distinct(list(chave)))[:5], ', '), '') AS exemplo_chaves,
  min(cobertura_temporal) AS cobertura
FROM newest_dicionario
WHERE id_tabela IS NOT NULL AND nome_coluna IS NOT NULL
GROUP BY id_tabela, nome_coluna
