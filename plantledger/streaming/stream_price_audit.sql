-- uses: price_change_audit
SELECT * FROM price_change_audit
