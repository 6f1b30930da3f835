SELECT ano, id_municipio, rede, evento_id, count(origem_ultimo_valor) AS linhas_atualizadas,
  avg(taxa_alfabetizacao) AS taxa_anterior, taxa_alfabetizacao_atualizada AS taxa_nova
FROM winning_events LEFT JOIN silver_municipal_results USING (ano, id_municipio, rede)
WHERE rule = 'arrival'
GROUP BY ALL
