SELECT *, round(latest_insecurity_rate::DECIMAL(28, 9), 1) || '%' AS bar_label FROM worst_counties
