SELECT * FROM hits_amounts
