SELECT * FROM hits_expired
