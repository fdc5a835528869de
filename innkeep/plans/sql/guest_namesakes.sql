SELECT first_name, last_name, count(DISTINCT rtrim(guest_id)) AS ids FROM guest
GROUP BY first_name, last_name HAVING count(DISTINCT rtrim(guest_id)) >= 2
