SELECT * FROM card_texts
