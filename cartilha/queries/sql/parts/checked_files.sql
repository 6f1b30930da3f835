-- The staged files with their state and network label, and the first reason to reject each.
SELECT e.*, s.uf, l.label,
  CASE
    WHEN doc IS NULL THEN 'json_invalido'
    WHEN coalesce(evento_id, '') = '' OR ano IS NULL THEN 'sem_chave'
    WHEN NOT list_has_all(json_keys(doc), ['id_municipio', 'rede', 'taxa_alfabetizacao_atualizada', 'timestamp_evento'])
      THEN 'campo_ausente'
    WHEN s.uf IS NULL THEN 'uf_desconhecida'
    WHEN l.label IS NULL THEN 'rede_desconhecida'
    WHEN rate_text IS NOT NULL AND rate IS NULL THEN 'taxa_invalida'
  END AS motivo
FROM staged_events e
LEFT JOIN state_of_prefix s ON s.prefix = left(e.id_municipio, 2)
LEFT JOIN label_of_code l ON l.id_tabela = 'municipio' AND l.nome_coluna = 'rede' AND l.chave = CAST(e.rede AS VARCHAR)
