WITH centred AS (
    SELECT *, median(amount::DECIMAL(12, 4)) OVER (PARTITION BY recipe) AS median_amount
    FROM production
)
SELECT *, (median(abs(amount - median_amount)) OVER (PARTITION BY recipe))::DECIMAL(12, 4)
              AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(amount - median_amount) > 6 * median_deviation
