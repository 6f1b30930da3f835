SELECT ano, sigla_uf, g.label AS serie, u.serie AS serie_codigo, r.label AS rede, u.rede AS rede_codigo,
  taxa_alfabetizacao, media_portugues, COLUMNS('proporcao_aluno_nivel_.'),
  'batch' AS origem_ultimo_valor, data_ingestao_datalake
FROM newest_uf u
LEFT JOIN label_of_code g ON g.id_tabela = 'uf' AND g.nome_coluna = 'serie' AND g.chave = u.serie::VARCHAR
LEFT JOIN label_of_code r ON r.id_tabela = 'uf' AND r.nome_coluna = 'rede' AND r.chave = u.rede::VARCHAR
