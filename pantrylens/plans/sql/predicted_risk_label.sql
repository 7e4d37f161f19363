SELECT * FROM binned_zips
