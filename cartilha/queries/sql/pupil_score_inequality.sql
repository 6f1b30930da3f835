WITH means AS (
  SELECT ano, serie, peso_aluno AS weight, proficiencia AS score,
    sum(score * weight) OVER grade / sum(weight) OVER grade AS overall,
    sum(score * weight) OVER state / sum(weight) OVER state AS of_state,
    sum(score * weight) OVER municipality / sum(weight) OVER municipality AS of_municipality,
    sum(score * weight) OVER network / sum(weight) OVER network AS of_network,
    sum(score * weight) OVER school / sum(weight) OVER school AS of_school
  FROM newest_alunos JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
  WHERE presenca = 1 AND proficiencia IS NOT NULL AND peso_aluno > 0 AND id_escola IS NOT NULL
  WINDOW grade AS (PARTITION BY ano, serie), state AS (PARTITION BY ano, serie, s.uf),
    municipality AS (PARTITION BY ano, serie, id_municipio), network AS (PARTITION BY ano, serie, id_municipio, rede),
    school AS (PARTITION BY ano, serie, id_municipio, rede, id_escola)
)
SELECT ano, serie, count(*) AS avaliados, any_value(overall) AS media,
  weighted_avg((score - overall) ** 2, weight) AS variancia_total,
  weighted_avg((of_state - overall) ** 2, weight) AS entre_ufs,
  weighted_avg((of_municipality - of_state) ** 2, weight) AS entre_municipios,
  weighted_avg((of_network - of_municipality) ** 2, weight) AS entre_redes,
  weighted_avg((of_school - of_network) ** 2, weight) AS entre_escolas,
  weighted_avg((score - of_school) ** 2, weight) AS dentro_escolas
FROM means
GROUP BY ano, serie
