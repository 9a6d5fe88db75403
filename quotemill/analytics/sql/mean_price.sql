-- Aggregate: the mean price, rounded once in whole units of the eighth place.
(((sum(price) * 200000000)::HUGEINT + count(*)) // (2 * count(*)) * 0.00000001)::DECIMAL(24, 8)
