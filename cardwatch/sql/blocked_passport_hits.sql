SELECT * FROM hits_blocked
