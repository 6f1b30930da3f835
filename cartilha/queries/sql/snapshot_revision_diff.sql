WITH cells AS (
  SELECT ano, data_ingestao_datalake AS stamp, dense_rank() OVER (PARTITION BY ano ORDER BY stamp) AS load_number,
    id_municipio, serie, rede, max(taxa_alfabetizacao) AS rate
  FROM municipio
  GROUP BY ano, stamp, id_municipio, serie, rede
), compared AS (
  SELECT coalesce(n.ano, o.ano) AS ano, coalesce(n.load_number, o.load_number + 1) AS load_number,
    coalesce(n.id_municipio, o.id_municipio) AS id_municipio, coalesce(n.serie, o.serie) AS serie,
    coalesce(n.rede, o.rede) AS rede,
    CASE WHEN o.ano IS NULL THEN 'incluido' WHEN n.ano IS NULL THEN 'removido'
      WHEN o.rate IS DISTINCT FROM n.rate THEN 'alterado' END AS mudanca,
    o.rate AS taxa_anterior, n.rate AS taxa_nova
  FROM cells n FULL JOIN cells o ON n.ano = o.ano AND n.load_number = o.load_number + 1
    AND n.id_municipio IS NOT DISTINCT FROM o.id_municipio
    AND n.serie IS NOT DISTINCT FROM o.serie AND n.rede IS NOT DISTINCT FROM o.rede
)
SELECT ano, stamp AS data_ingestao_datalake, id_municipio, serie, rede, mudanca, taxa_anterior, taxa_nova
FROM compared JOIN (SELECT DISTINCT ano, load_number, stamp FROM cells) USING (ano, load_number)
WHERE mudanca IS NOT NULL AND load_number > 1
