SELECT DISTINCT staff_id AS sk_staff, first_name || ' ' || last_name AS name, email
FROM staff
