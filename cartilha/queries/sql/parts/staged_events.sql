-- The staged files with their fields read; doc is null unless the file is one JSON object.
SELECT id_objeto, recebido_em, conteudo, doc,
  doc ->> 'evento_id' AS evento_id,
  doc ->> 'id_municipio' AS id_municipio,
  CASE WHEN regexp_full_match(doc ->> 'ano', '-?[0-9]+(\.0*)?') THEN TRY_CAST(doc ->> 'ano' AS INTEGER) END AS ano,
  CASE WHEN regexp_full_match(doc ->> 'rede', '-?[0-9]+(\.0*)?') THEN TRY_CAST(doc ->> 'rede' AS INTEGER) END AS rede,
  doc ->> 'taxa_alfabetizacao_atualizada' AS rate_text,
  CASE WHEN isfinite(TRY_CAST(rate_text AS DOUBLE)) THEN CAST(rate_text AS DOUBLE) END AS rate,
  doc ->> 'tipo_evento' AS tipo_evento,
  CASE WHEN regexp_matches(doc ->> 'timestamp_evento', 'T.*(Z|[+-][0-9:]+)$')
    THEN TRY_CAST(doc ->> 'timestamp_evento' AS TIMESTAMPTZ) END AS timestamp_evento
FROM (
  SELECT *, CASE WHEN json_type(TRY_CAST(conteudo AS JSON)) = 'OBJECT' THEN TRY_CAST(conteudo AS JSON) END AS doc
  FROM staging_json
)
