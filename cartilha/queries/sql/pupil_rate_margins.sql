WITH samples AS (
  SELECT ano, id_municipio, count(*) AS avaliados, sum(peso_aluno) ** 2 / sum(peso_aluno ** 2) AS n,
    sum(if(proficiencia >= 743, peso_aluno, 0)) / sum(peso_aluno) AS p, 1.96::DOUBLE AS z,
    z * sqrt(z * z + 4 * n * p * (1 - p)) AS root
  FROM newest_alunos
  WHERE serie = 2 AND rede = 3 AND presenca = 1 AND proficiencia IS NOT NULL AND peso_aluno > 0
    AND id_municipio IS NOT NULL
  GROUP BY ano, id_municipio
), targets AS (
  SELECT ano, id_municipio, avg(meta_alfabetizacao) AS target FROM rated_targets WHERE grain = 'municipal' GROUP BY ALL
)
SELECT ano, id_municipio, avaliados, n AS amostra_efetiva, 100 * p AS taxa_alfabetizacao, target AS meta_alfabetizacao,
  round(100 * (2 * n * p + z * z - root) / (2 * (n + z * z)), 6) AS limite_inferior,
  round(100 * (2 * n * p + z * z + root) / (2 * (n + z * z)), 6) AS limite_superior,
  CASE
    WHEN limite_superior < target THEN 'abaixo'
    WHEN limite_inferior > target THEN 'acima'
    WHEN target IS NOT NULL THEN 'inconclusivo'
  END AS situacao
FROM samples LEFT JOIN targets USING (ano, id_municipio)
