-- uses: parse_requests
-- The write requests with empty text as null, and with their parsed dates and numbers.
SELECT * REPLACE (nullif(name, '') AS name, nullif(surname, '') AS surname,
                  nullif(phone, '') AS phone, nullif(recipe, '') AS recipe,
                  nullif(ingredient, '') AS ingredient)
FROM write_requests JOIN parse_requests USING (request_id)
