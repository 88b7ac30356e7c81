-- uses: silver_number_stints
SELECT * FROM silver_number_stints
