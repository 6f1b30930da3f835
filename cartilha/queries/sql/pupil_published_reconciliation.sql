WITH published AS (
  SELECT ano, id_municipio, serie, rede, avg(taxa_alfabetizacao) AS taxa_publicada FROM newest_municipio GROUP BY ALL
)
SELECT ano, id_municipio, serie, rede, coalesce(p.avaliados, 0) AS avaliados, taxa_alfabetizacao AS taxa_microdados,
  taxa_publicada, round(taxa_alfabetizacao - taxa_publicada, 6) AS diferenca
FROM pupil_literacy_indicator p FULL JOIN published USING (ano, id_municipio, serie, rede)
WHERE id_municipio IS NOT NULL AND serie IS NOT NULL AND rede IN (2, 3)
