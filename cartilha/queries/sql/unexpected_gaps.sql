SELECT ano, sigla_uf FROM states_without_results WHERE ano <> 2025
