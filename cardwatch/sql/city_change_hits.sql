SELECT * FROM hits_cities
