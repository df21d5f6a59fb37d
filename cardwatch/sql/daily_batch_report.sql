SELECT * FROM report
