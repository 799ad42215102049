SELECT DISTINCT zipcode FROM stations
