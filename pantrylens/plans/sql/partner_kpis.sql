SELECT * FROM partner_headlines
