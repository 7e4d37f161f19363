SELECT * EXCLUDE (yoy_change) FROM monthly_changes
