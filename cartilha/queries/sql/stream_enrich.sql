SELECT evento_id, ano, id_municipio, s.uf, nome_municipio, e.rede AS rede_codigo, l.label AS rede,
  taxa_alfabetizacao_atualizada, timestamp_evento, data_ingestao_datalake
FROM eventos e
LEFT JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
LEFT JOIN name_of_id ON codigo_municipio = id_municipio
LEFT JOIN label_of_code l ON l.id_tabela = 'municipio' AND l.nome_coluna = 'rede' AND l.chave = e.rede::VARCHAR
