-- uses: typed_requests, delete_restrict
-- The delete requests that are not refused.
SELECT * FROM typed_requests ANTI JOIN delete_restrict USING (request_id) WHERE op = 'D'
