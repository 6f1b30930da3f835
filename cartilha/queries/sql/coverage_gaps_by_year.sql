SELECT ano, count(*) AS ufs_sem_resultado FROM states_without_results GROUP BY ano
