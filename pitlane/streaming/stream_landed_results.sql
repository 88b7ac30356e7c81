-- uses: flatten_results
SELECT * FROM flatten_results
