-- The return is worked out in whole billionths, since dividing decimals gives a double.
SELECT id AS movie_id, title, {{ valid_release_date }} AS release_date,
       budget::DECIMAL(38, 9) AS budget, revenue::DECIMAL(38, 9) AS revenue,
       gain::DECIMAL(38, 9) AS profit,
       (billionths::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9) AS roi
FROM (
    SELECT *, revenue::HUGEINT - budget AS gain,
           sign(gain) * ((abs(gain) * 2000000000 + budget) // (2 * budget::HUGEINT)) AS billionths
    FROM raw_movies
    WHERE budget > 0 AND revenue > 0
)
