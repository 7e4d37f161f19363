SELECT * FROM merged_labor
