SELECT * FROM scored_zips
