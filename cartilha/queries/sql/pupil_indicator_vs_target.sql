WITH rates AS (
  SELECT ano, s.uf, count(*) AS avaliados, weighted_avg(100 * (proficiencia >= 743)::DOUBLE, peso_aluno) AS rate
  FROM newest_alunos JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
  WHERE serie = 2 AND rede IN (2, 3) AND presenca = 1 AND proficiencia IS NOT NULL AND peso_aluno > 0
  GROUP BY ano, ROLLUP (s.uf)
)
SELECT r.ano, r.uf, avaliados, rate AS taxa_alfabetizacao, avg(t.meta_alfabetizacao) AS meta_alfabetizacao,
  rate - avg(t.meta_alfabetizacao) AS deficit_meta
FROM rates r
LEFT JOIN rated_targets t ON t.ano = r.ano AND (t.sigla_uf = r.uf OR (r.uf IS NULL AND grain = 'national'))
GROUP BY r.ano, r.uf, avaliados, rate
