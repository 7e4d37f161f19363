SELECT partner_id, composite_efficiency_score, efficiency_tier FROM rated_partners
