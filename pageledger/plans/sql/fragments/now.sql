TIMESTAMPTZ '2025-04-15 12:00:00+00'
