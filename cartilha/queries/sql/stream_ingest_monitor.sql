SELECT strftime(make_timestamp(epoch_us(data_ingestao_datalake)), '%Y-%m-%d') AS dia, ano, count(*) AS entregas,
  count(DISTINCT evento_id) AS eventos_distintos, count(*) FILTER (delay > 3600) AS atrasadas,
  max(delay) AS atraso_maximo
FROM (SELECT *, (epoch_us(data_ingestao_datalake) - epoch_us(timestamp_evento)) / 1e6 AS delay FROM eventos)
GROUP BY ALL
