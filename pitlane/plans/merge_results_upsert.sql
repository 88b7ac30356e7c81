-- uses: silver_results
SELECT * FROM silver_results
