WITH loads AS (
    SELECT *, (driverref, number, code, forename, surname, dob, nationality, url) AS details FROM drivers
    QUALIFY row_number() OVER (PARTITION BY driverid, _loaded_at
        ORDER BY driverref NULLS LAST, number NULLS LAST, code NULLS LAST, forename NULLS LAST, surname NULLS LAST, dob NULLS LAST,
                 nationality NULLS LAST, url NULLS LAST) = 1
), starts AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY driverid ORDER BY _loaded_at)
    QUALIFY row_number() OVER w = 1 OR details IS DISTINCT FROM lag(details) OVER w
)
SELECT driverid AS driver_id, CAST(row_number() OVER w AS INTEGER) AS version, _loaded_at AS valid_from,
       lead(_loaded_at) OVER w AS valid_to, lead(_loaded_at) OVER w IS NULL AS is_current,
       driverref AS driver_ref, number, code, forename, surname, dob, nationality, url
FROM starts
WINDOW w AS (PARTITION BY driverid ORDER BY _loaded_at)
