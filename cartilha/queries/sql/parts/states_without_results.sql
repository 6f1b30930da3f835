-- The years and states with a target but no public-network result.
SELECT ano, sigla_uf FROM newest_meta_alfabetizacao_uf
EXCEPT
SELECT ano, sigla_uf FROM silver_state_results WHERE rede = 'Pública (Estadual e Municipal)'
