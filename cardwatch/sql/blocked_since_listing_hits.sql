SELECT * FROM hits_blocked_since
