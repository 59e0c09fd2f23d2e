SELECT forename || ' ' || surname AS full_name, min(driver_id) AS driver_id, count(*) AS namesakes
FROM drivers
GROUP BY full_name
