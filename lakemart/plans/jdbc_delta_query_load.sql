-- Active accounts changed strictly after the mark 2025-04-01.
SELECT account_code, siren, siret, account_state, updated_at
FROM accounts WHERE account_state = 'A' AND updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
