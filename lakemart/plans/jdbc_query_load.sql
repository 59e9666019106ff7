-- Per-company account count and latest change, loaded with the run clock.
SELECT siren, CAST(count(*) AS BIGINT) AS n_accounts, max(updated_at) AS last_update, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS load_ts
FROM accounts GROUP BY siren
