SELECT id_municipio, count(rate) AS anos, round(regr_slope(rate, ano), 6) AS inclinacao,
  round(least(greatest(regr_avgy(rate, ano) + regr_slope(rate, ano) * (2030 - regr_avgx(rate, ano)), 0), 100), 6)
    AS taxa_2030,
  arg_max(goal, ano) FILTER (goal IS NOT NULL) AS meta_2030, taxa_2030 >= meta_2030 AS atinge_meta
FROM (
  SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate, max(meta_alfabetizacao_2030) AS goal
  FROM newest_meta_alfabetizacao_municipio
  WHERE id_municipio IS NOT NULL
  GROUP BY ALL
)
GROUP BY id_municipio
HAVING anos >= 2
