-- uses: price_change_audit
SELECT name, coalesce(arg_max(new_price, seq), i.price_per_unit) AS price_per_unit,
       max(seq) AS last_seq, count(seq) AS updates
FROM ingredients i LEFT JOIN price_change_audit ON ingredient = name
GROUP BY name, i.price_per_unit
