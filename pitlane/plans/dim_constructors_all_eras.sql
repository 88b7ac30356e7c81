-- uses: silver_constructors
SELECT constructor_id, constructor_ref, constructor_name, nationality AS constructor_nationality,
       wikipedia_url AS constructor_url, root_team_name, team_lineage_id, is_rebrand AS rebrand,
       is_successor_team AS successor_team, is_current_name AS current_name
FROM silver_constructors
