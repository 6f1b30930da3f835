SELECT id_aluno, ano, s.uf, id_municipio, n.nome_municipio, id_escola, g.label AS serie, a.serie AS serie_codigo,
  r.label AS rede, a.rede AS rede_codigo, presenca, proficiencia, peso_aluno
FROM newest_alunos a
JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
LEFT JOIN name_of_id n ON n.codigo_municipio = id_municipio
LEFT JOIN label_of_code g ON g.id_tabela = 'alunos' AND g.nome_coluna = 'serie' AND g.chave = a.serie::VARCHAR
LEFT JOIN label_of_code r ON r.id_tabela = 'alunos' AND r.nome_coluna = 'rede' AND r.chave = a.rede::VARCHAR
