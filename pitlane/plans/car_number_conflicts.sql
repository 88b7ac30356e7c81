-- uses: silver_results
SELECT race_id, number, count(DISTINCT driver_id) AS driver_count, min(driver_id) AS min_driver_id,
       max(driver_id) AS max_driver_id
FROM silver_results
WHERE number IS NOT NULL AND number NOT IN ('\N', '')
GROUP BY race_id, number
HAVING count(DISTINCT driver_id) >= 2
