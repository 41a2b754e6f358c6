SELECT * FROM first_fed
