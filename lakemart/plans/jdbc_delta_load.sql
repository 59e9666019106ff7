-- Accounts changed strictly after the mark 2025-04-01, with the new mark.
SELECT account_code, siren, siret, account_state, updated_at, max(updated_at) OVER () AS new_mark
FROM accounts WHERE updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
