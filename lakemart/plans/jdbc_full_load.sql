-- Full copy of accounts with the run clock as load timestamp.
SELECT account_code, siren, siret, account_state, updated_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS load_ts FROM accounts
