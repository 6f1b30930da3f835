SELECT ano, id_municipio, serie, rede, count(*) AS matriculados, count(*) FILTER (assessed) AS avaliados,
  weighted_avg(100 * (proficiencia >= 743)::DOUBLE, peso_aluno) AS taxa_alfabetizacao,
  weighted_avg(proficiencia, peso_aluno) AS media_portugues,
  100 * count(*) FILTER (presenca = 1) / count(*) AS percentual_participacao
FROM (
  SELECT * REPLACE (CASE WHEN assessed THEN proficiencia END AS proficiencia)
  FROM (SELECT *, presenca = 1 AND proficiencia IS NOT NULL AND peso_aluno > 0 AS assessed FROM newest_alunos)
)
GROUP BY ano, id_municipio, serie, rede
