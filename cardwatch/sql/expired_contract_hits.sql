SELECT * FROM hits_contract
