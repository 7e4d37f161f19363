SELECT * FROM quartered_zips
