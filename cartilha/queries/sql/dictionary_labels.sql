SELECT DISTINCT nome_coluna, id_tabela, chave, valor FROM newest_dicionario WHERE nome_coluna IN ('rede', 'serie')
