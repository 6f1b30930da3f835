SELECT ano, s.uf, id_municipio, n.nome_municipio, g.label AS serie, m.serie AS serie_codigo, r.label AS rede,
  m.rede AS rede_codigo, taxa_alfabetizacao, media_portugues, COLUMNS('proporcao_aluno_nivel_.'),
  'batch' AS origem_ultimo_valor, data_ingestao_datalake
FROM newest_municipio m
JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
LEFT JOIN name_of_id n ON n.codigo_municipio = id_municipio
LEFT JOIN label_of_code g ON g.id_tabela = 'municipio' AND g.nome_coluna = 'serie' AND g.chave = m.serie::VARCHAR
LEFT JOIN label_of_code r ON r.id_tabela = 'municipio' AND r.nome_coluna = 'rede' AND r.chave = m.rede::VARCHAR
