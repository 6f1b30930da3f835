-- The label of each code, per table and column.
SELECT id_tabela, nome_coluna, chave, max(valor) AS label FROM newest_dicionario GROUP BY ALL
