-- Each key's winning event under each of the three ways to choose it.
SELECT rule, e.*
FROM stream_enrich e, (VALUES ('arrival'), ('event_time'), ('since_reload')) AS rules(rule)
WHERE e.uf IS NOT NULL AND rede IS NOT NULL
  AND NOT (rule = 'since_reload' AND coalesce(
    e.data_ingestao_datalake < (SELECT max(data_ingestao_datalake) FROM municipio m WHERE m.ano = e.ano), false))
QUALIFY row_number() OVER (
  PARTITION BY rule, ano, id_municipio, rede
  ORDER BY CASE WHEN rule = 'event_time' THEN timestamp_evento ELSE data_ingestao_datalake END DESC NULLS LAST,
    evento_id DESC, data_ingestao_datalake DESC) = 1
