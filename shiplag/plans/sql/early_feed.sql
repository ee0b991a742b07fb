-- The feed rows received before 2025.
FROM order_feed WHERE received_at < TIMESTAMP '2025-01-01'
