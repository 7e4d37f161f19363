SELECT * EXCLUDE (kind, id) FROM partners JOIN rated_figures ON kind = 'partner' AND id = partner_id
