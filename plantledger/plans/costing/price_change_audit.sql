WITH moves AS (
    SELECT seq, name AS ingredient,
           lag(c.price_per_unit, 1, i.price_per_unit) OVER (PARTITION BY name ORDER BY seq)
               AS old_price,
           c.price_per_unit AS new_price
    FROM (SELECT DISTINCT * FROM price_changes) c JOIN ingredients i USING (name)
    WHERE c.price_per_unit > 0
), worded AS (
    SELECT *, [CASE WHEN p = 0 THEN '0'
                    ELSE if(p < 0, '-', '') || rtrim(trim(abs(p)::VARCHAR, '0'), '.') END
               FOR p IN [old_price, new_price]] AS prices
    FROM moves
)
SELECT seq, ingredient, old_price, new_price,
       format('Price of {} has changed from {} to {}', ingredient, prices[1], prices[2]) AS message
FROM worded
