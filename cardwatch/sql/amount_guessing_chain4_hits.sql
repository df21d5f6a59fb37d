SELECT * FROM hits_amounts4
