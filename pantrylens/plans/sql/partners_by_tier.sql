SELECT efficiency_tier, partner_id, partner_name, composite_efficiency_score FROM rated_partners
