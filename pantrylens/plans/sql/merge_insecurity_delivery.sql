SELECT * FROM merged_insecurity
