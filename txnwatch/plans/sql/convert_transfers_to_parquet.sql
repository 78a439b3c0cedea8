-- The stored copy holds exactly the input transfers.
SELECT * FROM transfers
