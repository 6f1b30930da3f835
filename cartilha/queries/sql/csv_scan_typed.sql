SELECT caminho, whole['ano'] AS ano, txt['id_municipio'] AS id_municipio, whole['serie'] AS serie,
  whole['rede'] AS rede, num['taxa_alfabetizacao'] AS taxa_alfabetizacao, num['media_portugues'] AS media_portugues,
  num['proporcao_aluno_nivel_0'] AS proporcao_aluno_nivel_0, num['proporcao_aluno_nivel_1'] AS proporcao_aluno_nivel_1,
  num['proporcao_aluno_nivel_2'] AS proporcao_aluno_nivel_2, num['proporcao_aluno_nivel_3'] AS proporcao_aluno_nivel_3,
  num['proporcao_aluno_nivel_4'] AS proporcao_aluno_nivel_4, num['proporcao_aluno_nivel_5'] AS proporcao_aluno_nivel_5,
  num['proporcao_aluno_nivel_6'] AS proporcao_aluno_nivel_6, num['proporcao_aluno_nivel_7'] AS proporcao_aluno_nivel_7,
  num['proporcao_aluno_nivel_8'] AS proporcao_aluno_nivel_8
FROM csv_records
WHERE tabela = 'municipio'
