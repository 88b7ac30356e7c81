-- uses: driver_season_stats
SELECT * FROM driver_season_stats
