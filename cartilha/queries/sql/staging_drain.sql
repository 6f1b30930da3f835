WITH files AS (
  SELECT *, strftime(timezone('UTC', recebido_em), '%Y-%m') AS mes,
    coalesce(evento_id <> '' AND ano IS NOT NULL, false) AS accepted
  FROM staged_events
),
drains AS (
  SELECT mes, count(*) FILTER (accepted) AS processados, count(*) FILTER (NOT accepted) AS falhas
  FROM files
  GROUP BY mes
),
stored AS (
  SELECT d.mes, min(f.mes) AS first_month, max(f.mes) AS last_month,
    last(rate ORDER BY recebido_em, id_objeto) AS last_rate
  FROM drains d JOIN files f ON accepted AND f.mes <= d.mes
  GROUP BY d.mes, ano, evento_id
)
SELECT mes, processados, falhas, count(*) FILTER (first_month = mes) AS novos,
  count(*) FILTER (first_month < mes AND last_month = mes) AS substituidos,
  count(first_month) AS registros, avg(last_rate) AS taxa_media
FROM drains LEFT JOIN stored USING (mes)
GROUP BY mes, processados, falhas
