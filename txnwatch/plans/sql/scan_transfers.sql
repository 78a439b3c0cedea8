-- Every stored transfer, all eleven columns.
SELECT * FROM transfers
