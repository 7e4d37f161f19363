SELECT * FROM merged_partners
