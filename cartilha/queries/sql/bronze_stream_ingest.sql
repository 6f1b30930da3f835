SELECT ano, evento_id, id_municipio, rede, rate AS taxa_alfabetizacao_atualizada, tipo_evento, timestamp_evento
FROM staged_events
WHERE evento_id <> '' AND ano IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ano, evento_id ORDER BY recebido_em DESC, id_objeto DESC) = 1
