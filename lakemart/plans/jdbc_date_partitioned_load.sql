-- Accounts changed strictly after the mark 2025-04-01 (the split adds or drops nothing).
SELECT account_code, siren, siret, account_state, updated_at
FROM accounts WHERE updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
