SELECT * FROM text_businesses
