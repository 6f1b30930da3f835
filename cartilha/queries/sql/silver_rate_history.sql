WITH loaded AS (
  SELECT ano, id_municipio, l.label AS rede, data_ingestao_datalake AS stamp, max(taxa_alfabetizacao) AS rate,
    'batch' AS origin
  FROM municipio m
  JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
  JOIN label_of_code l ON l.id_tabela = 'municipio' AND l.nome_coluna = 'rede' AND l.chave = m.rede::VARCHAR
  WHERE l.label IS NOT NULL
  GROUP BY ano, id_municipio, l.label, stamp
),
streamed AS (
  SELECT ano, id_municipio, rede, data_ingestao_datalake AS stamp,
    last(taxa_alfabetizacao_atualizada ORDER BY evento_id) AS rate, 'streaming' AS origin
  FROM stream_enrich e
  WHERE e.uf IS NOT NULL AND rede IS NOT NULL
  GROUP BY ALL
),
-- Each load first removes every key of its years.
removed AS (
  SELECT ano, id_municipio, rede, stamp, NULL AS rate, 'absent' AS origin
  FROM (SELECT ano, id_municipio, rede FROM loaded UNION SELECT ano, id_municipio, rede FROM streamed)
  JOIN (SELECT DISTINCT ano, data_ingestao_datalake AS stamp FROM municipio) USING (ano)
),
states AS (
  FROM (FROM removed UNION ALL FROM loaded UNION ALL FROM streamed)
  QUALIFY row_number() OVER (PARTITION BY ano, id_municipio, rede, stamp ORDER BY origin DESC) = 1
),
changes AS (
  FROM states
  WINDOW in_time AS (PARTITION BY ano, id_municipio, rede ORDER BY stamp)
  QUALIFY origin IS DISTINCT FROM lag(origin) OVER in_time OR rate IS DISTINCT FROM lag(rate) OVER in_time
)
SELECT ano, id_municipio, rede, stamp AS valido_de,
  lead(stamp) OVER (PARTITION BY ano, id_municipio, rede ORDER BY stamp) AS valido_ate,
  rate AS taxa_alfabetizacao, origin AS origem_ultimo_valor
FROM changes
QUALIFY origin <> 'absent'
