-- uses: data_test_results
SELECT * EXCLUDE (layer) FROM data_test_results WHERE layer = 'gold'
