WITH means AS (
  SELECT ano, id_municipio, g.uf, avg(taxa_alfabetizacao) AS rate, avg(meta_alfabetizacao) AS target,
    avg(percentual_participacao) AS percentual_participacao, avg(media_portugues) AS media_portugues
  FROM gold_target_municipal g
  GROUP BY ALL
), samples AS (
  SELECT ano, id_municipio, count(proficiencia) AS tested
  FROM newest_alunos
  WHERE rede = 3 AND presenca = 1
  GROUP BY ALL
)
SELECT ano, id_municipio, m.uf, rate AS taxa_alfabetizacao, target AS meta_alfabetizacao, rate - target AS deficit_meta,
  percentual_participacao, media_portugues, gap_taxa_alfabetizacao_municipal_estadual AS gap_rede,
  coalesce(tested, 0) AS avaliados
FROM means m LEFT JOIN gold_gap_municipal USING (ano, id_municipio) LEFT JOIN samples USING (ano, id_municipio)
