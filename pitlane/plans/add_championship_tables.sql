WITH checked AS (
    SELECT 'seasons' AS table_name, 'year' AS column_name, 'not_null' AS rule, 'error' AS severity, count(*) AS failures FROM seasons WHERE year IS NULL
    UNION ALL
    SELECT 'constructor_results' AS table_name, 'constructorresultsid' AS column_name, 'not_null' AS rule, 'error' AS severity, count(*) AS failures FROM constructor_results WHERE constructorresultsid IS NULL
    UNION ALL
    SELECT 'constructor_standings' AS table_name, 'constructorstandingsid' AS column_name, 'not_null' AS rule, 'error' AS severity, count(*) AS failures FROM constructor_standings WHERE constructorstandingsid IS NULL
    UNION ALL
    SELECT 'driver_standings' AS table_name, 'driverstandingsid' AS column_name, 'not_null' AS rule, 'error' AS severity, count(*) AS failures FROM driver_standings WHERE driverstandingsid IS NULL
    UNION ALL
    SELECT 'constructor_results' AS table_name, 'raceid' AS column_name, 'not_null' AS rule, 'warn' AS severity, count(*) AS failures FROM constructor_results WHERE raceid IS NULL
    UNION ALL
    SELECT 'constructor_results' AS table_name, 'constructorid' AS column_name, 'not_null' AS rule, 'warn' AS severity, count(*) AS failures FROM constructor_results WHERE constructorid IS NULL
    UNION ALL
    SELECT 'constructor_standings' AS table_name, 'raceid' AS column_name, 'not_null' AS rule, 'warn' AS severity, count(*) AS failures FROM constructor_standings WHERE raceid IS NULL
    UNION ALL
    SELECT 'constructor_standings' AS table_name, 'constructorid' AS column_name, 'not_null' AS rule, 'warn' AS severity, count(*) AS failures FROM constructor_standings WHERE constructorid IS NULL
    UNION ALL
    SELECT 'driver_standings' AS table_name, 'raceid' AS column_name, 'not_null' AS rule, 'warn' AS severity, count(*) AS failures FROM driver_standings WHERE raceid IS NULL
    UNION ALL
    SELECT 'driver_standings' AS table_name, 'driverid' AS column_name, 'not_null' AS rule, 'warn' AS severity, count(*) AS failures FROM driver_standings WHERE driverid IS NULL
    UNION ALL
    SELECT 'seasons', 'year', 'unique', 'error', count(*) FROM (SELECT year FROM seasons WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM checked
