SELECT table_name, column_name, severity, null_count,
       CASE WHEN null_count = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (VALUES
    ('circuits', 'circuitid', 'error', (SELECT count(*) FROM circuits WHERE circuitid IS NULL)),
    ('constructors', 'constructorid', 'error', (SELECT count(*) FROM constructors WHERE constructorid IS NULL)),
    ('drivers', 'driverid', 'error', (SELECT count(*) FROM drivers WHERE driverid IS NULL)),
    ('races', 'raceid', 'error', (SELECT count(*) FROM races WHERE raceid IS NULL)),
    ('results', 'resultid', 'error', (SELECT count(*) FROM results WHERE resultid IS NULL)),
    ('sprint_results', 'resultid', 'error', (SELECT count(*) FROM sprint_results WHERE resultid IS NULL)),
    ('qualifying', 'qualifyid', 'error', (SELECT count(*) FROM qualifying WHERE qualifyid IS NULL)),
    ('races', 'circuitid', 'warn', (SELECT count(*) FROM races WHERE circuitid IS NULL)),
    ('lap_times', 'raceid', 'warn', (SELECT count(*) FROM lap_times WHERE raceid IS NULL)),
    ('lap_times', 'driverid', 'warn', (SELECT count(*) FROM lap_times WHERE driverid IS NULL)),
    ('pit_stops', 'raceid', 'warn', (SELECT count(*) FROM pit_stops WHERE raceid IS NULL)),
    ('pit_stops', 'driverid', 'warn', (SELECT count(*) FROM pit_stops WHERE driverid IS NULL)),
    ('qualifying', 'raceid', 'warn', (SELECT count(*) FROM qualifying WHERE raceid IS NULL)),
    ('qualifying', 'driverid', 'warn', (SELECT count(*) FROM qualifying WHERE driverid IS NULL)),
    ('qualifying', 'constructorid', 'warn', (SELECT count(*) FROM qualifying WHERE constructorid IS NULL)),
    ('results', 'raceid', 'warn', (SELECT count(*) FROM results WHERE raceid IS NULL)),
    ('results', 'driverid', 'warn', (SELECT count(*) FROM results WHERE driverid IS NULL)),
    ('results', 'constructorid', 'warn', (SELECT count(*) FROM results WHERE constructorid IS NULL)),
    ('sprint_results', 'raceid', 'warn', (SELECT count(*) FROM sprint_results WHERE raceid IS NULL)),
    ('sprint_results', 'driverid', 'warn', (SELECT count(*) FROM sprint_results WHERE driverid IS NULL)),
    ('sprint_results', 'constructorid', 'warn', (SELECT count(*) FROM sprint_results WHERE constructorid IS NULL))
) AS t(table_name, column_name, severity, null_count)
