-- The text of n / d. Whole hundredths keep the rounding exact, since DuckDB divides decimals as doubles.
CASE WHEN n > 0 THEN (((200 * n::HUGEINT + d) // nullif(2 * d, 0))::DECIMAL(30, 0) * 0.01)::VARCHAR ELSE '0' END
